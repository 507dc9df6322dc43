"""Corpus operators on small made-up rows, against plain Python versions and round trips."""

import hashlib
import os
import re
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from facturo.llm import (
    decontamination,
    language_id,
    near_duplicates,
    packing,
    perplexity,
    quality_rules,
    repeated_passages,
    secrets,
    token_counts,
    warc,
)
from facturo.llm.tables import saved, shared_folder
from facturo.llm.tokens import END_OF_TEXT, Encoder, read_vocabulary

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row string, kept string"
PASSAGE = " ".join(f"p{i}" for i in range(30))


def prose(seed, n=60):
    return " ".join(f"{'the' if i % 5 == 0 else 'w'}{(seed * 7919 + i * i) % 997}" for i in range(n))


def rows():
    """Made-up documents: nulls, blanks, ties, copies, near copies, a shared passage and a long text."""
    near = prose(1, 200).split()
    near[100] = "changed"
    texts = [prose(1, 200), " ".join(near), prose(1, 200), None, "", " \n\t", "one", prose(2) + " " + PASSAGE]
    texts += [PASSAGE + "\n" + prose(3), "é 漢字 " * 20, prose(4, 3000), "same " * 40, prose(5)]
    made = [(i, text, "en", "src", "clash", "clash") for i, text in enumerate(texts)]
    return [*made, made[-1], (None, prose(6), None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return saved(spark.createDataFrame(rows(), SCHEMA).coalesce(2), "docs")


@pytest.fixture(scope="module")
def none(docs):
    return saved(docs.where("false"), "none")


def ordered(found):
    return sorted((tuple(r) for r in found), key=repr)


def test_quality_measures_match_a_plain_version(docs, none):
    found = quality_rules.quality_rules(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    expected = []
    for doc_id, text, *_ in rows():
        words = WORDS.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected.append(
            (doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed)
        )
    assert ordered(found.collect()) == ordered(expected)
    assert quality_rules.good_quality(docs).columns == docs.columns
    assert quality_rules.quality_rules(none).count() == 0


def test_classes_hold_copies_and_near_copies(docs, none):
    found = near_duplicates.jaccard_join(docs).collect()
    classes = {r["doc_id"]: r["class_id"] for r in found}
    assert len(found) == len(rows())
    assert classes[0] == classes[1] == classes[2] == 0
    assert all(classes[i] == i for i in range(3, 13))
    assert {r["doc_id"]: r["n_links"] for r in found}[6] == 0
    kept = near_duplicates.one_of_each_class(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows()) - 3
    assert near_duplicates.jaccard_join(none).count() == 0


def test_every_link_in_a_group_of_near_copies_is_counted(spark):
    # Made-up near copies: each changes its own few words of one text, so their similarity varies around the threshold.
    texts = []
    for i in range(300):
        words = prose(9, 200).split()
        for k in range(i % 6):
            words[(i * 37 + k * 41) % 200] = f"changed{i}x{k}"
        texts.append(" ".join(words))
    texts = sorted(set(texts))
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["n_links"] for r in near_duplicates.jaccard_join(made).collect()}
    expected = {i: sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}
    assert found == expected and len(set(expected.values())) > 3


def test_contamination_counts_words_inside_benchmark_windows(spark, docs):
    items = [(7, PASSAGE.upper()), (7, PASSAGE), (8, "one"), (9, None), (None, "absent words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["row"]["doc_id"]: r for r in decontamination.find_contamination(docs, benchmark, ["doc_id"]).collect()}
    assert (found[7]["n_hit"], found[7]["items"], found[7]["contaminated"]) == (30, ["7"], True)
    assert found[8]["spans"][0]["start"] == 0 and found[8]["spans"][0]["length"] == 30
    assert found[6]["items"] == ["8"] and not found[3]["contaminated"] and found[0]["n_hit"] == 0
    assert not any(
        r["contaminated"] for r in decontamination.find_contamination(docs, benchmark.limit(0), ["doc_id"]).collect()
    )


def test_secrets_are_replaced_and_the_rest_stays(spark, none):
    # Made-up credentials and look-alikes.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    texts = [f'first token = "{key}" then {key[:4]}' for key in keys] + [f"commit {key} of thementioning" for key in keys]
    made = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    found = secrets.scan_secrets(made, secrets.presumed_findings(made)).select("row.*", "redacted").collect()
    for row in found:
        if row["doc_id"] < 60:
            assert row["redacted"] == f'first token = "{secrets.REDACTED}" then {keys[row["doc_id"]][:4]}'
        else:
            assert row["redacted"] == row["text"]
    assert secrets.scan_secrets(none, secrets.presumed_findings(none)).count() == 0


def test_every_kind_of_secret_is_found(spark):
    # Made-up credentials and look-alikes.
    def made(i):
        return hashlib.sha1(f"kind {i}".encode()).hexdigest()

    kinds = [
        ('password = "{}"', lambda i: f"Tr0u{i}&{made(i)[:4]}!"),
        ("db_passwd: {}", lambda i: f"{made(i)[:7]}#9"),
        ("Authorization: Bearer {}", lambda i: made(i)),
        ("API_KEY={}", lambda i: f"{made(i)[:12]}.{made(i)[12:20]}"),
        ("we found {} there", lambda i: f"AKIA{made(i)[:16].upper()}"),
        ("use {} for it", lambda i: f"ghp_{made(i)[:36]}"),
    ]
    secret = [(form, value(i)) for i in range(20) for form, value in kinds]
    harmless = [f"commit {made(i)} of password: required and token: thementioning" for i in range(60)]
    rows = [(i, form.format(value)) for i, (form, value) in enumerate(secret)]
    docs = spark.createDataFrame(rows + [(1000 + i, t) for i, t in enumerate(harmless)], "doc_id long, text string")
    found = {r["doc_id"]: r["redacted"] for r in secrets.scan_secrets(docs, secrets.presumed_findings(docs)).select("row.*", "redacted").collect()}
    missed = [text for i, text in rows if found[i] != secret[i][0].format(secrets.REDACTED)]
    assert missed == []
    assert [found[1000 + i] for i in range(60)] == harmless


def test_packing_is_gapless_and_restores_the_tokens(docs, none):
    pieces = packing.token_pieces(docs, read_vocabulary()).withColumn("row", F.monotonically_increasing_id())
    placed = saved(packing.pack(saved(pieces, "pieces")), "placed")
    at = {}
    for r in placed.orderBy("sequence_id", "offset").collect():
        assert r["offset"] == at.get(r["sequence_id"], 0)
        at[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(at.values()) <= packing.CAPACITY
    assert {r["sequence_id"]: len(r["ids"]) // 4 for r in packing.assemble(placed).collect()} == at
    assert packing.pack_documents(none, read_vocabulary()).count() == 0


def test_end_of_text_markers_are_one_token():
    # Made-up texts with the marker in the middle, at the ends, beside white space and cut in two.
    mark = "<|endoftext|>"
    texts = [f"a{mark}b", f"{mark}{mark} {mark}", f" {mark} one  {mark}  two \n{mark}\n", "an <|endof", "text|> end"]
    texts += ["foo bar ", " ", "x y", f"é {mark}漢字", "", mark]
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [exact.encode(text, add_special_tokens=False).ids for text in texts]
    ids, bounds = Encoder(read_vocabulary(), markers=True).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == expected
    ordinary, ends = Encoder(read_vocabulary()).encode(pa.array(texts))
    assert END_OF_TEXT not in ordinary and len(ends) == len(bounds)


def test_packed_documents_make_up_training_sequences(docs):
    packed = saved(packing.pack_documents(docs, read_vocabulary()), "packed")
    expected = packing.token_pieces(docs, read_vocabulary())
    assert ordered(packed.select(expected.columns).collect()) == ordered(expected.collect())
    sequences = packing.assemble(packed).collect()
    assert sum(len(r["ids"]) // 4 for r in sequences) == packed.agg(F.sum("length")).first()[0]


def test_token_files_are_stitched_across_blocks(spark, docs):
    written = token_counts.write_token_files(docs, read_vocabulary(), shared_folder(spark, "tokens"))
    whole = ordered(token_counts.scan_token_files(written).collect())
    assert ordered(token_counts.scan_token_files(written, block_tokens=7).collect()) == whole
    assert len(whole) == len(rows())


def test_token_counts_are_joined_without_a_broadcast(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    counted = token_counts.token_counts_of_folder(spark, scratch_dir)
    assert counted.count() == len(rows())
    assert "Broadcast" not in counted._jdf.queryExecution().executedPlan().toString()


def test_archives_store_equal_payloads_once(spark):
    pages = [(1, "u", "<p>a</p>"), (2, "u", "<p>a</p>"), (3, None, None), (4, "x", ""), (5, "y", "é" * 1000)]
    made = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(made, shared_folder(spark, "warc"))).collect()
    kinds = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in found}
    assert kinds == {
        "1": (8, "revisit", "2"),
        "2": (8, "response", None),
        "3": (0, "revisit", "4"),
        "4": (0, "response", None),
        "5": (2000, "response", None),
    }
    assert warc.read_archives(warc.write_archives(made.limit(0), shared_folder(spark, "warc"))).count() == 0


def test_repeated_passages_stay_in_the_first_document_only(docs, none):
    left = {r["doc_id"]: r for r in repeated_passages.remove_repeats(docs).collect()}
    assert left[7]["n_removed"] == 0 and left[8]["n_removed"] == 30 and left[8]["text"] == prose(3)
    assert left[2]["text"] == "" and left[3]["n_words"] == 0
    assert repeated_passages.remove_repeats(none).count() == 0


def test_repeats_equal_brute_force_however_the_scan_is_split(spark, monkeypatch):
    random = Random(5)
    shared = [[f"s{random.randrange(40)}" for _ in range(random.randrange(10, 60))] for _ in range(12)]
    texts = {}
    for i in range(300):
        parts = [random.choice(shared)[random.randrange(5) :] if random.random() < 0.4 else [f"w{random.random()}"] for _ in range(6)]
        texts[i] = [word for part in parts for word in part]
    first = {}
    for i, words in texts.items():
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), i)
    expected = {}
    for i, words in texts.items():
        gone = {at + k for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < i for k in range(13)}
        expected[i] = " ".join(word for at, word in enumerate(words) if at not in gone)
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    corpus = saved(rows.repartition(9), "corpus")
    ask, splits = repeated_passages._ask, iter(["1", "9"])

    def ask_then_split_anew(*args):
        answers = ask(*args)
        spark.conf.set("spark.sql.files.minPartitionNum", next(splits))
        return answers

    monkeypatch.setattr(repeated_passages, "_ask", ask_then_split_anew)
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", 4000)
    spark.conf.set("spark.sql.files.minPartitionNum", "4")
    try:
        left = repeated_passages.remove_repeats(corpus)
        assert {r["doc_id"]: r["text"] for r in left.collect()} == expected
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_perplexity_tells_noise_from_trusted_text(spark):
    noise = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(5)]
    made = [(i, prose(i), "en") for i in range(100)] + [(100 + i, text, "en") for i, text in enumerate([*noise, None])]
    corpus = saved(spark.createDataFrame(made, "doc_id long, text string, lang string").coalesce(2), "corpus")
    labels = spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in perplexity.classify_quality(corpus, labels).collect()}
    assert sum(kept[i] for i in range(100)) >= 99 and not any(kept[i] for i in range(100, 106))


def test_languages_are_told_apart(spark, small_dir, none):
    found = language_id.languages_of_folder(spark, small_dir).where("held_out")
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    right, total = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 30 and right > 0.95
    made = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], "doc_id long, text string")
    labelled = spark.createDataFrame([("some words", "en"), ("andere worte", "de")], "text string, lang string")
    found = language_id.identify_languages(made, labelled, ["doc_id"]).collect()
    assert {r["lang_pred"] for r in found} == {"und"} and {r["score"] for r in found} == {0.0}
