"""The one Python step of extraction: an Arrow-batched pass that parses each page once.

Only the rows and columns that reach this step cross into Python; filter and select
before calling it, because Catalyst cannot push predicates through ``mapInArrow``.
The ``html`` column goes in and a struct of raw fields comes out, so nothing
downstream carries page bodies through a shuffle. Pages are parsed where their splits
lie, unless the setting ``emplens.pages.partitions`` asks for a spread.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from emplens.functions.page_fields import PAGE_PASSES

_SHIPPED: set[str] = set()
#: Session setting: tasks that pages are dealt to before parsing; unset or 0 parses them where they lie.
PARTITIONS_SETTING = "emplens.pages.partitions"
#: Pages that a task holds as Python objects at once. Their trees take many times the space of the page bodies.
STEP_PAGES = 32


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local session (once per application).

    Equivalent to passing the package with ``--py-files``, which is how a cluster
    deployment provides it.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    if not spark.sparkContext.master.startswith("local"):
        # On a cluster the package ships with the application (--py-files or an
        # installed wheel); nothing is staged in a machine-local folder.
        _SHIPPED.add(app)
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    handle, archive = tempfile.mkstemp(prefix="emplens-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def _failed(struct_type: StructType) -> dict:
    return {f.name: None for f in struct_type.fields} | {"parse_error": "unexpected"}


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of at most ``STEP_PAGES``."""
    for batch in batches:
        for at in range(0, batch.num_rows, STEP_PAGES):
            yield batch.slice(at, STEP_PAGES)


def parse_pages(df: DataFrame, pass_name: str, out_col: str = "page",
                html_col: str = "html", url_col: str = "url", arg_col: str | None = None,
                dedupe_key: str | None = None) -> DataFrame:
    """Replace ``html_col`` with ``out_col``, the page pass ``pass_name`` applied to each row.

    Rows with a NULL page body get a NULL struct. ``arg_col`` names a column passed to
    the pass as a third argument (the routed section, for the all-sections pass).

    With ``dedupe_key``, rows sharing that key are identical copies and one is kept. Copies are
    dropped after the pass, so the shuffle moves extracted fields and never page bodies.

    Parsing costs far more than moving a page. A table stored in fewer splits than the session
    has cores is therefore worth spreading: set ``emplens.pages.partitions`` in the session to the
    number of tasks that pages are dealt to before they are parsed.
    """
    fn, struct_type = PAGE_PASSES[pass_name]
    ship_package(df.sparkSession)
    partitions = int(df.sparkSession.conf.get(PARTITIONS_SETTING, "0"))
    if partitions and not df.isStreaming:
        df = df.repartition(partitions)
    keep = [f for f in df.schema.fields if f.name != html_col]
    out_schema = StructType(keep + [StructField(out_col, struct_type, True)])
    parsed_arrow_type = to_arrow_schema(StructType([StructField(out_col, struct_type, True)])).field(0).type
    names = [f.name for f in keep] + [out_col]
    has_url = url_col in df.columns

    def run(batches):
        for batch in _steps(batches):
            htmls = batch.column(html_col).to_pylist()
            urls = batch.column(url_col).to_pylist() if has_url else [None] * len(htmls)
            args = batch.column(arg_col).to_pylist() if arg_col else None
            values = []
            for i, (html, url) in enumerate(zip(htmls, urls)):
                if html is None:
                    values.append(None)
                    continue
                try:
                    values.append(fn(html, url, args[i]) if args is not None else fn(html, url))
                except Exception:
                    values.append(_failed(struct_type))
            columns = [batch.column(name) for name in names[:-1]]
            columns.append(pa.array(values, type=parsed_arrow_type))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    parsed = df.mapInArrow(run, out_schema)
    if dedupe_key is not None:
        parsed = parsed.dropDuplicates([dedupe_key])
    return parsed
