"""Input table schemas and the :class:`Lake`, which reads inputs and publishes job tables.

Every source is read with its declared schema, so types never depend on
inference and timestamps stay wall-clock (``timestamp_ntz``).  Column
selection happens right after the read so only the needed columns reach the
parquet reader.
"""

from __future__ import annotations

import hashlib
import json
import os
import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from merchantlens.session import retire_versions, tables_root

SCHEMAS: dict[str, str] = {
    "terminals": "affiliation_code string, document_number string, registered_at timestamp_ntz",
    "settlement_changes": "affiliation_code string, bank string, card_brand string, execution_date timestamp_ntz",
    "terminal_volume": ("terminal_code string, reference_date date, amount decimal(18,2), "
                        "transaction_qty bigint, loaded_at timestamp_ntz"),
    "bank_codes": "code string, code_kind string, bank_name string",
    "program_loans": "cpf_cnpj string, bank_name string, request_month string, disbursed_value double",
    "pix_transfers": ("month date, source_document string, target_bank_ispb string, relation_type string, "
                      "total_amount double, n_transfers bigint"),
    "credit_offers": ("offer_id bigint, customer_document string, customer_document_type string, "
                      "offer_type string, status string, uploaded_at timestamp_ntz, accepted_at timestamp_ntz, "
                      "disbursed_at timestamp_ntz, credit_amount double, credit_limit double, "
                      "interest_rate double, maximum_term int, acquirer_a_active boolean, "
                      "acquirer_b_active boolean, auto_receivables_advance boolean, over30_mob3 boolean"),
    "market_loans": ("root_document_number string, reference_date date, credit double, term_months int, "
                     "implicit_rate double, full_debt_act double, full_debt_3m double, full_problem_3m double, "
                     "default_month_prior int, over30_mob3 boolean, eligible_over30_mob3 boolean"),
    "policy_runs": ("run_id bigint, document string, processed_at timestamp_ntz, eligible boolean, "
                    "rating_value double, credit_rating string, model_version string, "
                    "reasons_not_eligible string, risk_group string, turnover_source string, audience string"),
    "establishments": ("cpf_cnpj string, activity_start_date date, cnae_main string, uf string, "
                       "municipality_code string, is_head_office boolean, partner_documents array<string>"),
    "merchant_months": ("document string, reference_month timestamp_ntz, tpv_own double, tpv_total double, "
                        "share_tpv_credit double, share_tpv_debit double, average_ticket_size double, "
                        "tpv_origin string, acquirer_a_active_30d boolean, acquirer_b_active_30d boolean, "
                        "working_capital_taken double, is_over30 int"),
    "messages": ("message_id bigint, document string, partition_date date, sent_at timestamp_ntz, "
                 "channel string, brand string, journey_name string, communication_name string, team string, "
                 "product string, sent boolean, delivered boolean, opened boolean, clicked boolean, "
                 "primary_button_clicked boolean, treatment string"),
}

# Tables of the own business, which the column profile covers; the ones added below come from outside.
TABLES: tuple[str, ...] = tuple(SCHEMAS)

SCHEMAS |= {
    "client_types": "document string, reference_month date, client_type string",
    "tam_merchants": "tam_id bigint, cpf_cnpj string",
    "tam_acquirers": "tam_id bigint, acquirer string",
    "base_rate": "rate_date date, annual_rate double",
}

_LOCK = threading.Lock()
_PUBLISHED: dict[tuple[str, str, str], tuple[str, object]] = {}
_MEMO: dict[tuple[str, str, str], object] = {}
_PATHS: dict[tuple[str, str], str] = {}


class Lake:
    """Input tables of one data folder, plus the tables the jobs derive from them.

    ``read`` loads an input table; ``derived`` returns a job table, writing it
    first unless this Spark application already wrote it for the same files.
    Written tables live under :func:`merchantlens.session.tables_root`, where
    later applications find them (``published``).
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        ident = self.source_dir if "://" in self.source_dir else os.path.abspath(self.source_dir)
        self.key = hashlib.sha1(ident.encode()).hexdigest()[:12]
        self.inputs = self._listing()

    def _listing(self) -> str:
        """Hash of the names, sizes and times of the folder's tables, so changed inputs aren't taken for known ones."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.source_dir)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        entries = files.listStatus(path) if files.exists(path) else []
        found = sorted((e.getPath().getName(), e.getLen(), e.getModificationTime()) for e in entries)
        return hashlib.sha1(repr(found).encode()).hexdigest()[:12]

    def path_of(self, name: str) -> str:
        """``<folder>/<name>.parquet`` (one file) or ``<folder>/<name>`` (a folder of files), on any file system.

        Checked through Spark's file listing, so object stores work like local disks.
        """
        key = (self.source_dir, name)
        with _LOCK:
            if key in _PATHS:
                return _PATHS[key]
        path = f"{self.source_dir}/{name}.parquet"
        try:
            self.spark.read.schema(SCHEMAS[name]).parquet(path)
        except AnalysisException:
            path = f"{self.source_dir}/{name}"
        with _LOCK:
            _PATHS[key] = path
        return path

    def read(self, name: str, *columns: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path_of(name))
        return df.select(*columns) if columns else df

    def table_path(self, name: str) -> str:
        return f"{tables_root(self.spark)}/{self.key}/{name}"

    def publish(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as table ``name`` (replacing its earlier content) and read it back.

        Each call writes a new version and then switches the name to it by a row in the table's
        version log, so frames built on an earlier version still read their rows, and a run that
        stops half-way leaves the earlier version in place.  Versions that this process wrote and
        replaced are deleted after a time (:func:`merchantlens.session.retire_versions`).
        """
        path = f"{self.table_path(name)}/{uuid.uuid4().hex[:12]}"
        schema = df.schema
        if partition_by:
            # rows of one partition value are gathered into few tasks (adaptive execution splits a large
            # value and merges small ones), so each value gets a few sizeable files, not one per task
            df = df.hint("rebalance", *partition_by)
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        version = self.spark.range(1).select(F.current_timestamp().alias("written_at"), F.lit(path).alias("path"),
                                             F.lit(schema.json()).alias("columns"))
        version.write.mode("append").parquet(f"{self.table_path(name)}/versions")
        with _LOCK:
            _PUBLISHED[self._entry(name)] = (path, schema)
        retire_versions(self.spark, self.table_path(name), path, {path})
        return self.load(name)

    def _entry(self, name: str) -> tuple[str, str, str]:
        """Key of what this application derived as ``name`` from the inputs as they are now."""
        return (self.spark.sparkContext.applicationId, f"{self.key}-{self.inputs}", name)

    def load(self, name: str) -> DataFrame:
        """Read a table this application published."""
        path, schema = _PUBLISHED[self._entry(name)]
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def published(self, name: str) -> DataFrame:
        """The latest version of table ``name``, whichever application wrote it."""
        log = self.spark.read.schema("written_at timestamp, path string, columns string").parquet(f"{self.table_path(name)}/versions")
        latest = log.agg(F.max(F.struct("written_at", "path", "columns")).alias("v")).first()["v"]
        schema = StructType.fromJson(json.loads(latest["columns"]))
        return self.spark.read.schema(schema).parquet(latest["path"]).select(*schema.names)

    def has(self, name: str) -> bool:
        return self._entry(name) in _PUBLISHED

    def memo(self, name: str, build: Callable[[], object]) -> object:
        """A small driver-side result (coefficients, cut points) computed once per application and folder."""
        key = self._entry(name)
        with _LOCK:
            if key in _MEMO:
                return _MEMO[key]
        value = build()
        with _LOCK:
            _MEMO[key] = value
        return value

    def derived(self, name: str, build: Callable[[], DataFrame],
                partition_by: Sequence[str] = ()) -> DataFrame:
        """The published table ``name``; built and written on first use in this application."""
        if self.has(name):
            return self.load(name)
        return self.publish(name, build(), partition_by)
