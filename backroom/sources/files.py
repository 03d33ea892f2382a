"""Uploaded image files as rows, for storage beside the image table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backroom.session import scratch_path
from backroom.sources.batches import BatchStore
from backroom.sources.tables import Tables


def read_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file under `folder` (searched recursively), whatever its name.

    Columns are those of the upload table: name (the last path segment),
    content and saved_at. Spark lists files in parallel and reads each file's
    bytes inside a task; nothing passes through the driver.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content",
                        F.col("modificationTime").cast("timestamp_ntz").alias("saved_at"))


def stored_images(uploads: DataFrame, images: DataFrame) -> DataFrame:
    """The bytes of every uploaded file, with the image rows that name it.

    A name saved more than once counts with its last save; of saves in the same
    second the one with the greatest id, where uploads have ids. Files named by
    several image rows give one row for each, files named by none keep NULL ids.
    Names are matched first and without the bytes, which join once at the end.
    """
    save = F.struct("saved_at", *(["id"] if "id" in uploads.columns else [])).alias("_save")
    last = uploads.groupBy("name").agg(F.max(save).alias("_save"))
    refs = images.where(F.col("url").isNotNull()).select(F.col("url").alias("name"), F.col("id").alias("image_id"), "product_id")
    bytes_ = uploads.select("name", "content", save).dropDuplicates(["name", "_save"])
    return last.join(refs, "name", "left").join(bytes_, ["name", "_save"]).select(
        "image_id", "product_id", F.col("name").alias("file_name"), F.octet_length("content").cast("long").alias("size"),
        "content", F.col("_save.saved_at").alias("saved_at"))


def image_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """All files of the upload table, matched to the image table."""
    t = Tables(spark, root)
    return stored_images(t.shop_upload, t.shop_image)


STORED_FILE = T.StructType([T.StructField("digest", T.StringType()), T.StructField("content", T.BinaryType())])
STORED_IMAGE = T.StructType([
    T.StructField("image_id", T.LongType()), T.StructField("url", T.StringType()), T.StructField("digest", T.StringType()),
    T.StructField("bytes", T.LongType()), T.StructField("images", T.LongType()), T.StructField("upload_id", T.LongType()),
])


def image_digests(uploads: DataFrame, images: DataFrame) -> DataFrame:
    """Every image row with the digest and size of its file, and how many image rows share that content.

    A name's file is its last save; an empty one counts as no file. `upload_id` is
    one save that holds the content. Files are hashed where they are read, so no
    bytes are shuffled.
    """
    hashed = F.struct(F.sha2("content", 256).alias("digest"), F.octet_length("content").cast("long").alias("bytes"),
                      F.col("id").alias("upload_id"))
    files = (uploads.groupBy(F.col("name").alias("url")).agg(F.max_by(hashed, F.struct("saved_at", "id")).alias("_file"))
             .select("url", "_file.*").where(F.col("bytes") > 0))
    rows = images.select(F.col("id").alias("image_id"), "url").join(files, "url", "left")
    # Uploads are far fewer than their uses, so a much-used photo meets one row here.
    shared = rows.groupBy("digest").agg(F.count("*").alias("images"), F.min("upload_id").alias("upload_id"))
    return rows.drop("upload_id").join(shared, "digest", "left").select(*STORED_IMAGE.fieldNames())


def run_image_store(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Store the files that image rows use, each content once, and the image rows pointing to them.

    `out_root` is a `BatchStore`: `files` gains the contents it does not hold yet,
    `images` lists all image rows anew. Only contents to be stored are moved.
    Returns the image rows.
    """
    t, store = Tables(spark, root), BatchStore(spark, out_root)
    with store.batch() as out:
        rows = out.write("images", image_digests(t.shop_upload, t.shop_image))
        wanted = rows.where(F.col("digest").isNotNull()).select("digest", F.col("upload_id").alias("id")).distinct().join(
            store.read("files", STORED_FILE).select("digest"), "digest", "left_anti")
        out.write("files", t.shop_upload.select("id", "content").join(wanted, "id").select(*STORED_FILE.fieldNames()))
    return rows


def read_image_store(spark: SparkSession, out_root: str) -> tuple[DataFrame, DataFrame]:
    """The image rows of the last run, and the files they use; a file that lost its last image is left out."""
    store = BatchStore(spark, out_root)
    rows = store.read("images", STORED_IMAGE, last_only=True)
    return rows, store.read("files", STORED_FILE).join(rows.select("digest").distinct(), "digest", "left_semi")


def image_store(spark: SparkSession, root: str) -> DataFrame:
    """Every image row with its file in a store that keeps each content once, built in a fresh scratch folder."""
    return run_image_store(spark, root, scratch_path(spark, "image_store")).drop("upload_id")


def upload_issues(uploads: DataFrame, images: DataFrame) -> DataFrame:
    """Files that no image row names, and image rows whose file is missing or empty.

    A name saved more than once counts with its last save. Only names and sizes
    are shuffled, never the bytes.
    """
    size = F.octet_length("content").cast("long")
    files = uploads.groupBy("name").agg(
        F.max_by(F.struct(size.alias("bytes")), F.struct("saved_at", "id")).alias("_file"))
    refs = (images.where(F.col("url").isNotNull()).groupBy(F.col("url").alias("name"))
            .agg(F.sort_array(F.collect_set("id")).alias("image_ids")))
    issue = (F.when(F.col("image_ids").isNull(), "orphan_file").when(F.col("_file").isNull(), "missing_file")
             .when(F.col("_file.bytes") == 0, "empty_file"))
    return (
        files.join(refs, "name", "full").withColumn("issue", issue).where(F.col("issue").isNotNull())
        .select("name", "issue", F.col("_file.bytes").alias("bytes"),
                F.coalesce("image_ids", F.array().cast("array<bigint>")).alias("image_ids"))
    )


def upload_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The upload folder against the image table: orphan, missing and empty files."""
    t = Tables(spark, root)
    return upload_issues(t.shop_upload, t.shop_image)


UPLOAD_RECONCILIATION_SQL = """
WITH f AS (
    SELECT name, octet_length(content) AS bytes FROM shop_upload
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY saved_at DESC, id DESC) = 1
),
r AS (SELECT url AS name, list(DISTINCT id ORDER BY id) AS image_ids FROM shop_image WHERE url IS NOT NULL GROUP BY url)
SELECT coalesce(f.name, r.name) AS name,
       CASE WHEN r.name IS NULL THEN 'orphan_file' WHEN f.name IS NULL THEN 'missing_file' ELSE 'empty_file' END AS issue,
       bytes, coalesce(image_ids, []) AS image_ids
FROM f FULL JOIN r ON f.name = r.name
WHERE r.name IS NULL OR f.name IS NULL OR bytes = 0
"""

IMAGE_STORE_SQL = """
WITH f AS (
    SELECT name, sha256(content) AS digest, octet_length(content) AS bytes FROM shop_upload
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY saved_at DESC, id DESC) = 1
)
SELECT i.id AS image_id, i.url, f.digest, f.bytes, CASE WHEN f.digest IS NOT NULL THEN count(*) OVER (PARTITION BY f.digest) END AS images
FROM shop_image i LEFT JOIN f ON f.name = i.url AND f.bytes > 0
"""
