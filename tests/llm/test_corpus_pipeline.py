"""The whole corpus pipeline over odd rows.  All texts that are added here are made up."""

import shutil

from pyspark.sql import functions as F

import corpus_pipeline


def test_all_stages_keep_odd_rows_and_all_columns(spark, sf0001, scratch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    good = docs.filter("length(text) BETWEEN 800 AND 2000").orderBy("doc_id").limit(40)
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet").filter("length(text) > 100")
    leaked = benchmark.limit(1).select(F.lit(-4).cast("long"), "text", F.lit("en"), F.lit("web"),
                                       F.length("text").cast("long"))
    odd = good.unionByName(good.limit(3)).unionByName(good.limit(2).withColumn("doc_id", F.lit(None))) \
        .union(leaked).union(spark.createDataFrame(
            [(-1, None, None, None, None), (-2, "", "en", "", 0),
             (-3, "a1/" * 200_000, "en", "web", 600_000)], docs.schema))
    odd = odd.withColumn("_key", F.lit("k")).withColumn("_copies", F.lit(None).cast("int")) \
        .withColumn("copy", F.col("doc_id") * 2)
    odd.write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sf0001}/{name}.parquet", scratch)
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == [*odd.columns, "copy_2"]
    rows = out.collect()
    assert rows and all(r["_key"] == "k" and r["_copies"] is None for r in rows)
    assert all(r["copy"] == (None if r.doc_id is None else 2 * r.doc_id) for r in rows)
    assert -4 not in {r.doc_id for r in rows}
    kept = [(r.text, r["copy_2"]) for r in rows]
    assert len(set(kept)) == len(kept)  # of equal texts one stays, in numbered copies
    empty = f"{scratch}/empty"
    odd.limit(0).write.parquet(f"{empty}/documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sf0001}/{name}.parquet", empty)
    assert corpus_pipeline.run(spark, empty).count() == 0
