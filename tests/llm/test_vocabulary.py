"""Source divergence and spelling variants against plain Python versions, on made-up texts."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa

from facturo.llm import source_divergence, spelling_variants
from facturo.llm.packed_terms import count_terms
from facturo.llm.tables import saved
from facturo.llm.words import as_texts, find_runs

SCHEMA = "doc_id long, text string, lang string, source string, term string, n string, word string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(word):
    return re.sub("[A-Z]", lambda m: m[0].lower(), word)


def made_up_docs():
    """Texts of words that differ by few letters, with long words, accents, nulls, blanks and a repeated row."""
    draw = random.Random(5)
    stems = ["bandar", "bandars", "bander", "Éclaira", "eclaira", "kolibri", "kolibrix", "straßen", "日本語のとても長い言葉です", "wort" * 6]
    stems += ["".join(draw.choices("abno", k=draw.randint(6, 7))) for _ in range(60)]
    rows = []
    for i in range(60):
        text = " ".join(draw.choices(stems, weights=[900 // (n + 1) for n in range(len(stems))], k=80)) + draw.choice(["", " x2y,z", " " + "q" * 3000])
        rows.append((i, text, draw.choice(["en", "de", None]), draw.choice(["a", "b", "é", None]), "c", "c", "c"))
    rows += [(60, None, "en", "a", None, None, None), (61, "", "fr", "a", None, None, None), (62, "one two", "fr", "b", None, None, None)]
    return [*rows, rows[0], (None, "bandar " * 9, "en", "a", None, None, None)]


def test_packed_terms_count_every_length():
    texts = ["a bb a", "", None, "bb " + "c" * 8 + " " + "c" * 9 + " " + "d" * 16, "d" * 17 + " " + "e" * 5000 + " " + "d" * 17]
    data = as_texts(pa.array(texts))
    starts, ends, bounds = find_runs(data, data.data != 0x20)
    owners = [i for i, n in enumerate(bounds[1:] - bounds[:-1]) for _ in range(n)]
    found = Counter()
    for terms, term, owner, count in count_terms(data.data, starts, ends, pa.array(owners).to_numpy()):
        names = terms.to_pylist()
        for t, o, n in zip(term, owner, count, strict=True):
            found[names[t], int(o)] += int(n)
    assert found == Counter((word, i) for i, text in enumerate(texts) for word in (text or "").split())


def plain_divergence(rows, top):
    counts, with_term, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source, words = lang or "", source or "", [lowered(w) for w in TERM.findall(text or "")]
        groups[lang].add(source)
        counts[lang, source].update(words)
        with_term[lang].update(set(words))
    result = []
    for lang, sources in groups.items():
        kept = [w for w, n in with_term[lang].items() if n >= 3]

        def shares(count, kept=kept):
            total = sum(count[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (count[w] + 1) // total for w in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][w] - p[o][w]) ** 2 // p[o][w] for w in kept), o) for o in sources - {s}]
            terms = [(-((p[s][w] - q[w]) ** 2 // q[w]), w) for w in kept if counts[lang, s][w] and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)]
    return result


def test_source_divergence_matches_a_plain_version(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = source_divergence.source_divergence(docs, top_terms=7).collect()
    assert sorted(map(tuple, found)) == sorted(plain_divergence(rows, 7))
    assert source_divergence.source_divergence(docs.where("false")).count() == 0


def plain_variants(rows):
    counts = Counter()
    for doc_id, text, *_ in rows:
        for word in map(lowered, re.findall("[A-Za-zÀ-ÿ]+", text or "")):
            checksum = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            at = checksum % len(word) if checksum % 199 == 0 else len(word)
            counts[word[:at] + word[at + 1 :]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
        return a != b and a[at + (len(a) == len(b)) :] == b[at + 1 :]

    around = {w: sorted((v for v in words if near(w, v)), key=lambda v: (-words[v], v)) for w in words}
    forms = {w: found[0] for w, found in around.items() if found and words[found[0]] >= 5 * words[w]}
    result = []
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        result.append((word, forms.get(word), root, n, len(around[word]), words.get(forms.get(word))))
    return result


def test_spelling_variants_match_a_plain_version(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = plain_variants(rows)
    assert any(form for _, form, *_ in expected)
    assert sorted(map(tuple, spelling_variants.spelling_variants(docs).collect()), key=str) == sorted(expected, key=str)
    assert spelling_variants.spelling_variants(docs.where("false")).count() == 0


def test_variants_are_joined_without_a_broadcast(spark):
    docs = spark.createDataFrame(made_up_docs(), SCHEMA)
    near = spelling_variants.near_words(saved(spelling_variants.frequent_words(docs), "words"))
    for found in (near, spelling_variants.spelling_variants(docs)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_forms_are_followed_to_the_last(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(9)]
    found = spelling_variants.last_forms(spark.createDataFrame(chain, "word string, form string")).collect()
    assert {tuple(r) for r in found} == {(f"w{i}", "w9") for i in range(9)}
