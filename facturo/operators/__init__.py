"""DataFrame operators shared by the jobs: de-duplication, upserts, graphs."""
