"""Checks of the planning masters before a linking run depends on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.quality import run_checks
from orderflow.operators.relational import mark_matches
from orderflow.session import load, written

#: For each master, the checks that ask for a key in other tables: (column, [(table, column), ...]).
LOOKUPS = {
    "plan_parts": {
        "no_version": ("name", [("salesitem_versions", "sales_item_id")]),
        "no_reference": ("referencepart", [("reference_parts", "value")]),
        "no_alias": ("name", [("item_aliases", "sales_item_id")]),
    },
    "salesitem_versions": {"no_hierarchy": ("net_element_version_id", [("product_hierarchy", "net_element_version_id")])},
    "linking_rules": {
        "no_item": ("itemid", [("item_aliases", "itemaliasid"), ("salesitem_versions", "sales_item_id")]),
        "no_bill": ("pli", [("plan_bom", "pli")]),
    },
    "plan_bom": {"no_part": ("sli", [("plan_parts", "name")]), "no_rule": ("pli", [("linking_rules", "pli")])},
}
WITH_QUANTITY = ("linking_rules", "plan_bom")


def master_quality_of(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Rows checked and failed for each check, and every failing row with its check.

    Distinct rows are judged, by all checks of their table at once.
    """
    counts, failures = [], []
    for table, lookups in LOOKUPS.items():
        rows = tables[table].distinct()
        checks = {}
        for check, (column, places) in lookups.items():
            known = reduce(DataFrame.union, [tables[t].select(c) for t, c in places])
            rows = mark_matches(rows, known.toDF("found"), {column: "found"}, f"_{check}")
            checks[check] = ~F.col(f"_{check}")
        if table in WITH_QUANTITY:
            checks["bad_quantity"] = ~F.coalesce(F.col("qty_per") > 0, F.lit(False))
        count, failed = run_checks(rows, table, checks, tables[table].columns)
        counts.append(count)
        failures.append(failed)
    return reduce(DataFrame.unionByName, counts), reduce(DataFrame.unionByName, failures)


def planning_master_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of the planning masters fail each check; the rows are written to a table of their own."""
    names = {*LOOKUPS, *(t for lookups in LOOKUPS.values() for _, places in lookups.values() for t, _ in places)}
    counts, failures = master_quality_of({t: load(spark, data_dir, t) for t in sorted(names)})
    written(failures, "failing-master-rows")
    return counts


PLANNING_MASTER_QUALITY_SQL = """
with parts as (select distinct * from plan_parts), versions as (select distinct * from salesitem_versions),
     rules as (select distinct * from linking_rules), bom as (select distinct * from plan_bom)
select 'plan_parts' as table_name, 'no_version' as check_name, count(*) as checked,
       count(*) filter (not exists (select 1 from salesitem_versions where sales_item_id = name)) as failed from parts
union all select 'plan_parts', 'no_reference', count(*), count(*) filter (not exists (select 1 from reference_parts where value = referencepart)) from parts
union all select 'plan_parts', 'no_alias', count(*), count(*) filter (not exists (select 1 from item_aliases where sales_item_id = name)) from parts
union all select 'salesitem_versions', 'no_hierarchy', count(*),
       count(*) filter (not exists (select 1 from product_hierarchy h where h.net_element_version_id = v.net_element_version_id)) from versions v
union all select 'linking_rules', 'no_item', count(*), count(*) filter (not exists (select 1 from item_aliases where itemaliasid = itemid)
       and not exists (select 1 from salesitem_versions where sales_item_id = itemid)) from rules
union all select 'linking_rules', 'no_bill', count(*), count(*) filter (not exists (select 1 from plan_bom b where b.pli = r.pli)) from rules r
union all select 'linking_rules', 'bad_quantity', count(*), count(*) filter (qty_per is null or not qty_per > 0) from rules
union all select 'plan_bom', 'no_part', count(*), count(*) filter (not exists (select 1 from plan_parts where name = sli)) from bom
union all select 'plan_bom', 'no_rule', count(*), count(*) filter (not exists (select 1 from linking_rules r where r.pli = b.pli)) from bom b
union all select 'plan_bom', 'bad_quantity', count(*), count(*) filter (qty_per is null or not qty_per > 0) from bom
"""
