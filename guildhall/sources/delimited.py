"""CSV ingestion for the wide order extract."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from guildhall.schemas import SRC1_ORDERS
from guildhall.sources.landing import FileFormat, land_new_files
from guildhall.storage.files import Folder
from guildhall.storage.table import Table

# UTF-8 with a header and LF line endings. Quoted fields escape quotes by doubling them and may
# contain line breaks. An empty field is null and "" is an empty string. Whitespace and backslashes
# are treated literally.
CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_HEADER_BYTES = 1024


def land_order_files(
    spark: SparkSession, files_dir: str, landing_dir: str
) -> DataFrame:
    """Ingest new order files and return the landing table.

    Records with a type mismatch are quarantined; files with mismatched columns are rejected.
    Spark cannot split multiline CSV, so deliver many files for parallelism. A file whose header
    ends in CRLF is read with CRLF as its line separator.
    """
    folder = Folder(spark, files_dir)
    options = CSV_FORMAT | {
        "enforceSchema": False,
        # Spark reads any string equal to ``nullValue`` as null, which by default includes "".
        "nullValue": uuid4().hex,
        # Defaults to the NUL character, which would be dropped when adjacent to a quote.
        "charToEscapeQuoteEscaping": '"',
    }

    def get_read_options(path: str) -> dict:
        header = folder.first_bytes(path, _HEADER_BYTES).partition(b"\n")[0]
        return options | {"lineSep": "\r\n"} if header.endswith(b"\r") else options

    file_format = FileFormat("csv", SRC1_ORDERS.schema, get_read_options)
    land_new_files(
        spark, file_format, files_dir, landing_dir, SRC1_ORDERS
    ).awaitTermination()
    return Table(spark, landing_dir, SRC1_ORDERS).read()
