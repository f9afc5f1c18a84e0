import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_on_a_small_corpus(spark, documents, prose, tmp_path):
    """Toxic texts, copies, benchmark passages and credentials are made up for the test."""
    item, key = prose(900, 30), "0123456789abcdef0123456789"
    texts = [prose(i, 80) + (" you idiot" if i % 5 == 0 else "") for i in range(100)]
    texts += [texts[1], texts[2] + " end", f"{prose(200, 40)} {item}", f"{prose(201, 40)} token={key}", None, ""]
    docs = documents(texts)
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, texts[1].split()[3])], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = {i for i in range(100) if i % 5} | {103, 104, 105}
    left = [set(range(106)) - {i for i in range(100) if i % 5 == 0}, kept | {102}, kept, kept]
    read = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, ((_, stage), ids) in enumerate(zip(corpus_pipeline.STAGES, left)):
        stage(spark, read, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        read = spark.read.parquet(f"{tmp_path}/{number}")
        assert read.schema == docs.schema
        assert {r["doc_id"] for r in read.select("doc_id").collect()} == ids
    clean = read.where("doc_id = 103").first()
    assert key not in clean["text"] and clean["n_chars"] == len(clean["text"])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == kept


def test_empty_corpus(spark, documents, tmp_path):
    docs = documents([])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    docs.select(F.col("doc_id").alias("item_id"), "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
