import random
from collections import defaultdict

from factorlab.llm import bloom, exact_dedup, queries
from tests.compare import duck_rows, rows_equal, spark_rows
from tests.conftest import data_dir
from tests.llm.rows import by_id, documents


def test_groups_match_sql(spark):
    import duckdb
    for scale in ("sf0.01", "odd"):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir(scale)}/documents.parquet')")
        got = exact_repeats = queries.exact_repeats(spark, data_dir(scale))
        ok, message = rows_equal(spark_rows(got), duck_rows(con, exact_dedup.REPEAT_GROUPS_SQL, exact_repeats.columns))
        assert ok, message


def test_odd_rows(spark):
    long = "word " * 100_000
    rows = [(5, "a  b"), (3, "a\tb"), (4, " a b"), (9, None), (8, ""), (7, long), (6, long + " "), (1, "a b"),
            (2, "once"), (2, "once"), (None, "once")]
    docs = documents(spark, rows)
    got = exact_dedup.repeat_groups(docs).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got if r.doc_id not in (2, None)}
    assert found == {5: (3, 2, False), 3: (3, 2, True), 4: (4, 1, True), 9: (8, 2, False), 8: (8, 2, True),
                     7: (6, 2, False), 6: (6, 2, True), 1: (1, 1, True)}
    assert sorted(r.kept for r in got if r.doc_id in (2, None)) == [False, False, True]
    left = exact_dedup.drop_repeats(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 4, 6, 8]
    assert exact_dedup.repeat_groups(docs.limit(0)).count() == exact_dedup.drop_repeats(docs.limit(0)).count() == 0


def test_hot_group(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "LARGE_GROUP", 100)
    rng = random.Random(3)
    rows = [(i, "same" if rng.random() < 0.4 else f"t{rng.randrange(3000)}") for i in range(4000)]
    want = defaultdict(list)
    for i, t in rows:
        want[t].append(i)
    got = by_id(exact_dedup.repeat_groups(documents(spark, rows)), "keep_id", "group_size")
    assert got == {i: (min(want[t]), len(want[t])) for i, t in rows}
    assert {r.doc_id for r in exact_dedup.drop_repeats(documents(spark, rows)).collect()} == {min(v) for v in want.values()}


def test_filter_loses_no_repeats_and_passes_most_others(spark):
    keys = spark.range(20_000).selectExpr("if(id < 1000, id % 500, id) AS k")
    for words in (bloom.words_for(20_000), 64):
        maybe, rest = bloom.split(keys, keys.k, bloom.build(keys, keys.k, words, at_least=2), words)
        assert {r.k for r in maybe.collect()} >= set(range(500))
        assert maybe.count() + rest.count() == 20_000
        if words > 64:
            assert rest.count() > 18_000
    left = bloom.without(keys, "k", spark.range(300).selectExpr("id AS k"))
    assert left.count() == 20_000 - 600
