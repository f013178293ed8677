"""A single access point for all audit inputs. Tables are opened lazily on first use."""

import json
from functools import cached_property, partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from tendertrace.execution import run_concurrently, pin_as_table
from tendertrace.sources import schemas
from tendertrace.sources.readers import ParquetFolder, Reader
from tendertrace.sources.schemas import FULL_LAYOUT, Layout, Table
from tendertrace.storage.files import Folder


class Inputs:
    """The input tables, with source columns mapped to the library's canonical names.

    Tables are read from the Parquet ``folder`` by default. If ``warehouse`` is given,
    the tables included in ``layout`` are read from it instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: Reader | None = None,
        layout: Layout = FULL_LAYOUT,
    ):
        self.spark = spark
        self._files = ParquetFolder(folder)
        self._warehouse = warehouse or self._files
        self._layout = layout

    def laid_out(self, layout: Layout) -> "Inputs":
        """Return new inputs that read the same sources with a different layout."""
        return Inputs(self.spark, self._files.folder, self._warehouse, layout)

    def _locate(self, table: Table) -> tuple[Reader, Table]:
        if table in self._layout.holds:
            return self._warehouse, self._layout.apply(table)
        return self._files, table

    def verify(self, *tables: Table) -> None:
        """Raise an error listing all missing tables and columns. Parquet scans silently null-fill missing columns."""
        sources = [self._locate(table) for table in tables]
        headers = run_concurrently(
            self.spark,
            *(partial(reader.columns, self.spark, table) for reader, table in sources),
        )
        if errors := [
            error
            for (_, table), header in zip(sources, headers)
            for error in table.faults(header)
        ]:
            raise schemas.MissingColumnsError("; ".join(errors))

    def untranslated(self, table: Table) -> DataFrame:
        """Read a table with its source column names."""
        reader, source_table = self._locate(table)
        return reader.read(self.spark, source_table)

    def _read(self, table: Table) -> DataFrame:
        reader, source_table = self._locate(table)
        return source_table.translate(reader.read(self.spark, source_table))

    @cached_property
    def facts(self) -> DataFrame:
        """The warehouse's contract fact table. Rows with the same ``contract_id`` are exact duplicates."""
        return self._read(schemas.FACTS)

    @cached_property
    def steady_facts(self) -> DataFrame:
        """`facts` for repeated scans, materialized if read from an export (slow to parse) or database (may change)."""
        reader, _ = self._locate(schemas.FACTS)
        return (
            self.facts
            if isinstance(reader, ParquetFolder)
            else pin_as_table(self.facts)
        )

    @cached_property
    def agency_units(self) -> DataFrame:
        """One row per purchasing unit, so ``agency_id`` is not unique."""
        return self._read(schemas.AGENCY_UNITS)

    @cached_property
    def suppliers(self) -> DataFrame:
        return self._read(schemas.SUPPLIERS)

    @cached_property
    def methods(self) -> DataFrame:
        return self._read(schemas.METHODS)

    @cached_property
    def registry(self) -> DataFrame:
        """The company registry, with one row per branch plus exact duplicates."""
        return self._read(schemas.REGISTRY)

    @cached_property
    def responses(self) -> DataFrame:
        """Stored responses from the company lookup service, including failures."""
        return self._read(schemas.RESPONSES)

    @cached_property
    def partners(self) -> DataFrame:
        return self._read(schemas.PARTNERS)

    @cached_property
    def bids(self) -> DataFrame:
        return self._read(schemas.BIDS)

    @cached_property
    def manual_links(self) -> DataFrame:
        return self._read(schemas.MANUAL_LINKS)

    @cached_property
    def feed(self) -> DataFrame:
        """Contracts that arrived after the warehouse load, with dates as unparsed strings."""
        return self._read(schemas.FEED)

    @cached_property
    def delete_requests(self) -> DataFrame:
        return self._read(schemas.DELETE_REQUESTS)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Outcomes of closed supplier audits."""
        return self._read(schemas.AUDIT_OUTCOMES)

    def requests(self, kind: str) -> DataFrame:
        """Return audit requests of the given kind: period, path, network or search."""
        requests = self._read(schemas.AUDIT_REQUESTS)
        return requests.filter(requests["kind"] == kind)


Source = str | PathLike | Inputs


def open_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Open a folder of Parquet tables, or return ``source`` unchanged if it is already an `Inputs`."""
    return source if isinstance(source, Inputs) else Inputs(spark, str(source))


def read_mapping(spark: SparkSession, path: str | PathLike) -> Layout:
    """Read a layout from a JSON file on any Spark-supported file system. See `Layout.from_mapping` for the format."""
    folder, separator, filename = str(path).rpartition("/")
    return Layout.from_mapping(
        json.loads(Folder(spark, f"{folder}{separator}.").read_text(filename))
    )
