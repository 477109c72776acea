"""The whole corpus pipeline on a small table with copies, leaks and odd rows."""

import random

import corpus_pipeline

# Made-up languages: words over different letters.
RANDOM = random.Random(6)
WORDS = {lang: ["".join(RANDOM.choices(letters, k=RANDOM.randint(3, 8))) for _ in range(900)] for lang, letters in (("p", "abcdefgh"), ("q", "klmnopqr"))}


def prose(lang, n, seed):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


def test_each_stage_takes_effect(spark, tmp_path):
    item = prose("p", 40, 999)
    rows = [(i, prose("pq"[i % 2], 70, i), "pq"[i % 2], "ab"[i % 5 == 0]) for i in range(80)]
    rows += [(100 + i, prose("p", 70, 0), "p", "a") for i in range(6)]                      # copies of document 0
    rows += [(110, prose("p", 70, 0) + " " + WORDS["p"][5], "p", "b")]                       # and a near copy
    rows += [(120, f"{prose('p', 30, 50)} {item} {prose('p', 30, 51)}", "p", "a")]           # a benchmark passage
    rows += [(130, "жщц юэя " * 40, None, "a"), (131, None, "p", "a"), (132, "", None, None), (133, "12 ?!", "q", "b")]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    ids = {r.doc_id for r in out}
    copies = {0, *range(100, 106), 110}
    assert len(ids & copies) == 1 and ids - copies == set(range(1, 80))
    assert [r.start for r in out] == [sum(x.n_tokens for x in out[:i]) for i in range(len(out))]


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
