"""Read manually maintained contracts from a folder of JSON files or an equivalent table."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.session import configure_session
from feedwarden.sources.tables import CONTRACT_FILES


def read_contract_files(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per contract file with its ``path``, ``modified_at`` and full ``content``.

    Read ``location`` as a folder if it contains ``*.json`` files at any depth, otherwise as a table.
    Files are read as binary so that a malformed file is reported instead of failing the job.
    Invalid UTF-8 yields empty content, which fails validation.
    """
    reader = configure_session(spark).read.format("binaryFile")
    files = reader.options(pathGlobFilter="*.json", recursiveFileLookup=True).load(
        location
    )
    if not files.inputFiles():
        return CONTRACT_FILES.read(spark, location)
    return files.selectExpr(
        "path",
        "modificationTime AS modified_at",
        "coalesce(try_validate_utf8(CAST(content AS STRING)), '') AS content",
    )
