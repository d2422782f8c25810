"""Readers for the lender's exported tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas of the exported tables, as the database exports them.
SCHEMAS = {
    "kontract": (
        "k_id bigint, k_kontract_no string, k_from_c_id bigint, k_from_kf_id bigint, "
        "k_from_pr_id int, k_pr_code string, db_id int, k_date_open timestamp_ntz, "
        "k_amount decimal(18,2), k_stopped_perc_ol_id bigint, k_is_restruct int, "
        "k_insurance_due decimal(18,2)"),
    "kontstate": (
        "ks_id bigint, ks_from_k_id bigint, ks_state int, ks_date_begin timestamp_ntz, "
        "ks_date_end date, ks_ol_is_delete int"),
    "knclient": (
        "kc_id bigint, kc_from_k_id bigint, kc_from_c_id bigint, "
        "kc_amount_approved decimal(18,2)"),
    "knaktlist": (
        "kal_id bigint, kal_from_kf_id bigint, kal_new_reg_id int, kal_new_kf_name string, "
        "kal_new_kf_officer bigint, kal_date date, kal_date_end date, is_delete int"),
    "debt_lines": (
        "k_id bigint, mode int, line_no int, sh_date date, zad_os decimal(18,2), "
        "zad_perc decimal(18,2), sh_calc_perc decimal(18,2), sh_calc_fine decimal(18,2), "
        "zad_kommis decimal(18,2)"),
    "kn_operbook": (
        "kob_id bigint, kob_from_ol_id bigint, kob_ol_date date, kob_ol_is_active int, "
        "kob_acc_dt bigint, kob_acc_kt bigint, kob_detail_id bigint, kob_summa decimal(18,2), "
        "kob_summa_val decimal(18,2), kob_summa_tax_dt decimal(18,2), "
        "kob_summa_tax_kt decimal(18,2), kob_insert_ts timestamp_ntz"),
    "ref_account": (
        "acc_id bigint, acc_code string, acc_name string, acc_from_sab_id bigint, "
        "acc_from_reg_id int, acc_object_kind int, acc_object_id bigint"),
    "sys_accbalance": (
        "sab_id bigint, sab_full_code string, sab_name string, sab_export_1c int, "
        "sab_tax_kind int"),
    "extsysmain": (
        "esm_id bigint, esm_trans_id string, esm_action string, esm_status int, "
        "esm_project string, esm_from_k_id bigint, esm_amount decimal(18,2), "
        "esm_date timestamp_ntz, esm_full_source string"),
    "operlist": (
        "ol_id bigint, ol_parent_id bigint, ol_from_esm_id bigint, ol_from_k_id bigint, "
        "ol_date date, ol_oper_type int, ol_oper_subtype int, is_delete int, ol_memo string"),
    "contdata_log": (
        "lsn bigint, op string, ts timestamp_ntz, "
        "before struct<cda_id:bigint, cda_from_c_id:bigint, cda_from_clt_id:bigint, "
        "cda_cont_kind:int, cda_is_main:int, cda_is_delete:int, cda_value:string>, "
        "after struct<cda_id:bigint, cda_from_c_id:bigint, cda_from_clt_id:bigint, "
        "cda_cont_kind:int, cda_is_main:int, cda_is_delete:int, cda_value:string>"),
    "routine_sources": (
        "catalog_id string, routine_name string, routine_kind string, relation_name string, "
        "routine_source string, system_flag int, param_count int"),
}

# The lender's tables in export order.
TABLES = tuple(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, base_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one exported table with its declared schema: the driver need not
    read file footers to infer it, and every job sees the same types however
    the files were written.  Filters and column selections made later are
    pushed into this scan.  ``declared=False`` reads whatever schema the
    files carry."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, names=TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def register_views(spark: SparkSession, base_dir: str, names=TABLES) -> None:
    """Expose the tables to SQL under their own names."""
    for name, df in read_tables(spark, base_dir, names).items():
        df.createOrReplaceTempView(name)
