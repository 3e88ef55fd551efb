"""Ready-to-run jobs over one extract folder.

Each function takes a session and the folder holding the catalog's tables
(one ``<table>.parquet`` per table) and returns the job's result as a
DataFrame.  Jobs that write tables write them below a fresh folder inside
the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from studgrid.model import ALL_TABLES, CATALOG_TABLES, SOURCE_TABLES
from studgrid.operators import constraints, dedup, impute, orphans, profile
from studgrid.plans import (
    appends, baskets, catalog, hierarchy, key_repair, learn, loads, mart, orphan_jobs, pieces, publishing, refresh, rollups,
    schedule, set_documents as documents,
)
from studgrid.plans import report as rpt
from studgrid.session import new_run_dir
from studgrid.sources import jdbc
from studgrid.sources.named import publish
from studgrid.sources.store import TableStore
from studgrid.sources.tables import read_table, read_tables, table_path
from studgrid.streaming import lines_stream, report_stream

# The report the daily job runs by default: plates in the catalog's most
# used color.
DEFAULT_CATEGORY = "Plate Pieces"
DEFAULT_COLOR = "Vivid Walnut"


def _t(spark, base, *names):
    return [read_table(spark, base, n) for n in names]


def category_color_report(spark: SparkSession, base: str, category_name: str = DEFAULT_CATEGORY,
                          color_name: str = DEFAULT_COLOR) -> DataFrame:
    """One row ``(part_count int)``; 0 when a name matches nothing."""
    cats, colors, parts, lines = _t(spark, base, "part_categories", "colors", "parts", "inventory_parts")
    return rpt.category_color_report(spark, cats, colors, parts, lines, category_name, color_name)


def category_color_report_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The report for every (category, color) pair with at least one part."""
    cats, colors, parts, lines = _t(spark, base, "part_categories", "colors", "parts", "inventory_parts")
    return rpt.category_color_report_matrix(cats, colors, parts, lines)


def approx_category_color_report(spark: SparkSession, base: str) -> DataFrame:
    """Distinct parts per (category, color), for every pair at once."""
    cats, colors, parts, lines = _t(spark, base, "part_categories", "colors", "parts", "inventory_parts")
    return rpt.approx_category_color_report(cats, colors, parts, lines)


def resolve_dimension_name(spark: SparkSession, base: str, dimension: str = "colors",
                           name: str = DEFAULT_COLOR) -> DataFrame:
    """The single id of a color or category name (case and trailing spaces ignored), or null."""
    return rpt.resolve_dimension_name_df(spark, read_table(spark, base, dimension), name)


def daily_report_run(spark: SparkSession, base: str, category_name: str = DEFAULT_CATEGORY,
                     color_name: str = DEFAULT_COLOR, report_name: str | None = None, at=None) -> DataFrame:
    """One scheduled run: compute the count, append a log row, return it."""
    t = read_tables(spark, base, ("part_categories", "colors", "parts", "inventory_parts"))
    store = TableStore(spark, new_run_dir(spark, "report"))
    store.adopt("report_log", table_path(base, "report_log"))
    return rpt.daily_report_run(
        spark, t["part_categories"], t["colors"], t["parts"], t["inventory_parts"], store,
        category_name, color_name, report_name, at,
    )


def report_history(spark: SparkSession, base: str, report_name: str | None = None) -> DataFrame:
    """The log, or one report's runs, newest first (null dates last)."""
    return rpt.report_history(read_table(spark, base, "report_log"), report_name)


def report_latest_per_name(spark: SparkSession, base: str) -> DataFrame:
    """Each report's last run, the value of the run before it, and its run count."""
    return rpt.report_latest_per_name(read_table(spark, base, "report_log"))


def report_log_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the log as tab-separated text with a header line and full timestamps."""
    path = new_run_dir(spark, "report-export")
    rpt.export_report_log(read_table(spark, base, "report_log"), path)
    return rpt.read_report_log_export(spark, path)


def report_value_forecast(spark: SparkSession, base: str) -> DataFrame:
    """A next-run forecast per report from its history of runs."""
    return rpt.report_value_forecast(read_table(spark, base, "report_log"))


# -- the mart ---------------------------------------------------------------
_MART_INPUTS = ("colors", "part_categories", "parts", "elements", "inventory_parts", "part_relationships")


def _mart_store(spark):
    return TableStore(spark, new_run_dir(spark, "mart"))


def dim_color(spark: SparkSession, base: str) -> DataFrame:
    """Every color, used or not, copied unchanged and keyed by its source id."""
    store = _mart_store(spark)
    store.write(mart.dim_color(read_table(spark, base, "colors")), "dim_color", "overwrite")
    return store.read("dim_color")


def dim_category(spark: SparkSession, base: str) -> DataFrame:
    """Every part category, copied unchanged and keyed by its source id."""
    store = _mart_store(spark)
    store.write(mart.dim_category(read_table(spark, base, "part_categories")), "dim_category", "overwrite")
    return store.read("dim_category")


def fact_parts(spark: SparkSession, base: str) -> DataFrame:
    """One row per (part, distinct element color) with the part's two measures."""
    t = read_tables(spark, base, ("parts", "elements", "inventory_parts", "part_relationships"))
    store = _mart_store(spark)
    store.write(
        mart.fact_parts(t["parts"], t["elements"], t["inventory_parts"], t["part_relationships"]),
        "fact_parts",
        "overwrite",
    )
    return store.read("fact_parts")


def build_mart(spark: SparkSession, base: str, on_violation: str = "fail") -> DataFrame:
    """Stage the three mart tables, check them, and publish them together."""
    t = read_tables(spark, base, _MART_INPUTS)
    return mart.build_mart(
        _mart_store(spark), t["colors"], t["part_categories"], t["parts"], t["elements"],
        t["inventory_parts"], t["part_relationships"], on_violation,
    )


def mart_category_color_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Totals per category and color, read from a freshly built mart."""
    t = read_tables(spark, base, _MART_INPUTS)
    store = _mart_store(spark)
    audit = mart.build_mart(
        store, t["colors"], t["part_categories"], t["parts"], t["elements"],
        t["inventory_parts"], t["part_relationships"], "report",
    )
    audit.collect()
    return mart.mart_category_color_rollup(
        store.read("dim_color"), store.read("dim_category"), store.read("fact_parts")
    )


def part_total_quantity(spark: SparkSession, base: str) -> DataFrame:
    """Sum of line quantities per part; null for parts without counted lines."""
    parts, lines = _t(spark, base, "parts", "inventory_parts")
    return mart.part_total_quantity(parts, lines)


def part_child_edge_count(spark: SparkSession, base: str) -> DataFrame:
    """Relationship rows per part as parent (every row and type counted); 0 if none."""
    parts, rels = _t(spark, base, "parts", "part_relationships")
    return mart.part_child_edge_count(parts, rels)


def parts_with_element_colors(spark: SparkSession, base: str) -> DataFrame:
    """Parts left-joined to their elements (one row per element, or one null row)."""
    parts, elements = _t(spark, base, "parts", "elements")
    return mart.parts_with_element_colors(parts, elements)


# -- profiles, cleaning and checks ------------------------------------------
def null_column_counts(spark: SparkSession, base: str) -> DataFrame:
    """Columns holding nulls: ``(table_name, column_name, n_null, null_share)``."""
    return profile.null_column_counts(read_tables(spark, base, SOURCE_TABLES))


def source_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """One row per table: rows, null cells, columns with nulls, has_nulls."""
    return profile.source_null_profile(read_tables(spark, base, SOURCE_TABLES))


def source_table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Size, repeated rows and first-column uniqueness of every table."""
    return profile.source_table_profile(read_tables(spark, base, ALL_TABLES))


def column_length_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per string column: longest value, edge white space, non-ASCII and blank values."""
    return profile.column_length_profile(read_tables(spark, base, ALL_TABLES))


def part_material_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Parts per material (null its own group) with their share of all parts."""
    return profile.part_material_distribution(read_table(spark, base, "parts"))


def impute_mean_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Fill numeric nulls with the column mean; filled columns become double."""
    return impute.impute_mean(read_table(spark, base, "colors"))


def impute_mode_text(spark: SparkSession, base: str) -> DataFrame:
    """Fill text and boolean nulls with the column mode; numeric columns untouched."""
    return impute.impute_mode(read_table(spark, base, "inventory_parts"))


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Null cells per required column, zero counts included."""
    return constraints.check_not_null(read_tables(spark, base, SOURCE_TABLES))


def check_max_length(spark: SparkSession, base: str) -> DataFrame:
    """String values longer than their column's limit, reported and never cut."""
    return constraints.check_max_length(read_tables(spark, base, SOURCE_TABLES))


def check_primary_keys(spark: SparkSession, base: str) -> DataFrame:
    """Null or repeated single-column keys: ``(table_name, key_value, n_rows)``."""
    return constraints.check_primary_keys(read_tables(spark, base, SOURCE_TABLES))


def check_composite_keys(spark: SparkSession, base: str) -> DataFrame:
    """(inventory, set) keys of the nested-set table that are null or repeated, exact or conflicting."""
    return constraints.check_composite_keys(read_tables(spark, base, ("inventory_sets",)))


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """Orphan rows and distinct orphan keys of every link, clean links included."""
    return constraints.check_foreign_keys(read_tables(spark, base, SOURCE_TABLES))


def check_theme_parents(spark: SparkSession, base: str) -> DataFrame:
    """Themes whose non-null parent_id names no theme (loops are not looked for)."""
    return constraints.check_theme_parents(read_table(spark, base, "themes"))


def orphan_set_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct inventory set numbers with no catalog set, and whether each is a figure."""
    inv, sets, figs = _t(spark, base, "inventories", "set_catalog", "minifigs")
    return orphans.orphan_set_keys(inv, sets, figs)


def orphan_cascade_after_drop(spark: SparkSession, base: str) -> DataFrame:
    """Child rows orphaned before and after inventories are dropped, per child link."""
    inv, sets, lines, nested = _t(spark, base, "inventories", "set_catalog", "inventory_parts", "inventory_sets")
    return orphans.orphan_cascade(inv, orphans.surviving_inventories(inv, sets), lines, nested)


def delete_orphan_inventories(spark: SparkSession, base: str) -> DataFrame:
    """Write the surviving inventories as a new table and return them."""
    inv, sets, lines, nested = _t(spark, base, "inventories", "set_catalog", "inventory_parts", "inventory_sets")
    store = TableStore(spark, new_run_dir(spark, "orphan-drop"))
    survivors = orphan_jobs.delete_orphan_inventories(store, inv, sets, lines, nested)
    return survivors


def orphan_near_miss_keys(spark: SparkSession, base: str) -> DataFrame:
    """Orphan keys that match a parent once case and surrounding white space are ignored."""
    names = ("parts", "set_catalog", "part_relationships", "elements", "inventory_parts", "inventories", "inventory_sets")
    return orphans.orphan_near_misses(read_tables(spark, base, names))


def inventory_parts_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Key values held by several rows, with the number of distinct full rows among them."""
    lines = read_table(spark, base, "inventory_parts")
    return dedup.key_repeats(lines, ["inventory_id", "part_num", "color_id", "is_spare"])


def inventory_parts_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct full row (null equal to null)."""
    store = TableStore(spark, new_run_dir(spark, "dedup"))
    store.write(dedup.drop_exact_copies(read_table(spark, base, "inventory_parts")), "inventory_parts", "create")
    return store.read("inventory_parts")


def report_log_compaction(spark: SparkSession, base: str) -> DataFrame:
    """One row per ``key``, failing when copies of a key disagree."""
    store = TableStore(spark, new_run_dir(spark, "log"))
    store.write(read_table(spark, base, "report_log"), "report_log", "create")
    compacted = dedup.compact(store.read("report_log"), "log_id")
    store.write(compacted, "report_log", "overwrite")
    return store.read("report_log")


# -- catalog analytics --------------------------------------------------------
def latest_inventory_per_set(spark: SparkSession, base: str) -> DataFrame:
    """Per set number: the inventory with the greatest version (null lowest, ties to the greater id)."""
    return catalog.latest_inventory_per_set(read_table(spark, base, "inventories"))


def set_piece_count_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Declared piece count against non-spare pieces of the latest inventory, per set."""
    return catalog.set_piece_count_reconciliation(*_t(spark, base, "set_catalog", "inventories", "inventory_parts"))


def theme_set_summary(spark: SparkSession, base: str) -> DataFrame:
    """Sets and declared pieces per (theme, year), with the theme's name."""
    return catalog.theme_set_summary(*_t(spark, base, "set_catalog", "themes"))


def color_trend_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Non-spare pieces per (release year, color), with each color's share of the year."""
    return catalog.color_trend_by_year(*_t(spark, base, "set_catalog", "inventories", "inventory_parts"))


def top_parts_per_category(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k most used parts of each category by total quantity, ties at the boundary kept."""
    return catalog.top_parts_per_category(*_t(spark, base, "parts", "inventory_parts"), k=k)


def set_color_palette(spark: SparkSession, base: str) -> DataFrame:
    """Colors of each set's latest inventory: count, dominant color and its share."""
    return catalog.set_color_palette(*_t(spark, base, "set_catalog", "inventories", "inventory_parts"))


def color_usage_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per color (used or not): lines, distinct parts and inventories, total and spare quantity."""
    return catalog.color_usage_summary(*_t(spark, base, "colors", "inventory_parts"))


def category_part_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per category: catalog parts, parts used in inventories, total quantity, colors seen."""
    return catalog.category_part_summary(*_t(spark, base, "part_categories", "parts", "inventory_parts"))


def element_inventory_color_gaps(spark: SparkSession, base: str) -> DataFrame:
    """(part, color) pairs used in inventories of known parts that have no element."""
    return catalog.element_inventory_color_gaps(*_t(spark, base, "parts", "elements", "inventory_parts"))


def minifig_inventory_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per figure: its inventories and their non-spare pieces against the declared count."""
    return catalog.minifig_inventory_summary(*_t(spark, base, "minifigs", "inventories", "inventory_parts"))


def inventory_version_diff(spark: SparkSession, base: str) -> DataFrame:
    """Per set with several inventories: (part, color) quantities that differ between the first and the
    latest version.
    """
    return catalog.inventory_version_diff(*_t(spark, base, "inventories", "inventory_parts"))


def inventories_per_set(spark: SparkSession, base: str) -> DataFrame:
    """Inventory rows per set number, largest first, then set number."""
    return catalog.inventories_per_set(read_table(spark, base, "inventories"))


def sets_per_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Nested-set rows per inventory, largest first, then inventory id."""
    return catalog.sets_per_inventory(read_table(spark, base, "inventory_sets"))


def rgb_code_check(spark: SparkSession, base: str) -> DataFrame:
    """Colors whose code is not six upper-case hex digits, with a fix where only case is wrong."""
    return catalog.rgb_code_check(read_table(spark, base, "colors"))


def theme_name_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Names (trimmed, lower-cased) used by several themes, with their ids ascending."""
    return catalog.theme_name_repeats(read_table(spark, base, "themes"))


def quantity_outlier_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose quantity exceeds both ``factor`` x the part's lower median and ``floor``."""
    return catalog.quantity_outlier_lines(read_table(spark, base, "inventory_parts"))


def approx_distinct_parts_by_color(spark: SparkSession, base: str) -> DataFrame:
    """Distinct parts per color."""
    return catalog.approx_distinct_parts_by_color(read_table(spark, base, "inventory_parts"))


def approx_heavy_hitter_parts(spark: SparkSession, base: str) -> DataFrame:
    """Parts holding at least ``phi`` of all lines, with their line counts."""
    return catalog.approx_heavy_hitter_parts(read_table(spark, base, "inventory_parts"))


def approx_quantity_percentiles_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile of line quantities per part category."""
    return catalog.approx_quantity_percentiles_by_category(*_t(spark, base, "parts", "inventory_parts"))


def sampled_inventory_lines(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample: each row kept with probability ``fraction``."""
    return catalog.sample_lines(read_table(spark, base, "inventory_parts"), fraction, seed)


# -- hierarchies ---------------------------------------------------------------
def theme_tree_paths(spark: SparkSession, base: str) -> DataFrame:
    """Root, depth and root-to-theme path of every theme, or its broken status."""
    return hierarchy.theme_tree_paths(read_table(spark, base, "themes"))


def theme_cycles(spark: SparkSession, base: str) -> DataFrame:
    """Loops of theme parent pointers: smallest member, members ascending, length."""
    return hierarchy.theme_cycles(read_table(spark, base, "themes"))


def theme_rollup_set_totals(spark: SparkSession, base: str) -> DataFrame:
    """Sets and declared pieces over each theme's subtree (itself and its descendants)."""
    return hierarchy.theme_rollup_set_totals(*_t(spark, base, "themes", "set_catalog"))


def part_relationship_closure(spark: SparkSession, base: str) -> DataFrame:
    """Every ancestor-descendant pair of the relationship graph with its shortest distance."""
    return hierarchy.part_relationship_closure(read_table(spark, base, "part_relationships"))


def part_variant_groups(spark: SparkSession, base: str) -> DataFrame:
    """Connected families of parts: smallest member as group id, and group size."""
    return hierarchy.part_variant_groups(*_t(spark, base, "parts", "part_relationships"))


def nested_set_part_explosion(spark: SparkSession, base: str) -> DataFrame:
    """Each set's pieces including nested sets (times their quantities), to any depth."""
    return hierarchy.nested_set_part_explosion(
        *_t(spark, base, "set_catalog", "inventories", "inventory_sets", "inventory_parts")
    )


# -- cleaning and loads --------------------------------------------------------
def clean_source_tables(spark: SparkSession, base: str, exclude=()) -> DataFrame:
    """Fill missing values of every table that has any and write cleaned copies."""
    target = TableStore(spark, new_run_dir(spark, "clean"))
    return loads.clean_source_tables(read_tables(spark, base, SOURCE_TABLES), target, exclude)


def load_folder_isolated(spark: SparkSession, base: str, mode: str = "create") -> DataFrame:
    """Load every ``<table>.<extension>`` of a folder; a failing table does not stop the rest."""
    target = TableStore(spark, new_run_dir(spark, "warehouse"))
    return loads.load_folder_isolated(spark, base, target, mode, "parquet", include=SOURCE_TABLES)


def load_direct(spark: SparkSession, base: str) -> DataFrame:
    """Stage every table, retype keys, check keys and links, publish the tables that pass."""
    root = new_run_dir(spark, "direct-load")
    return loads.load_direct(
        read_tables(spark, base, SOURCE_TABLES), TableStore(spark, root + "/staging"), TableStore(spark, root + "/source")
    )


def load_phased(spark: SparkSession, base: str, on_orphans: dict | None = None) -> DataFrame:
    """Declare keyed tables, append rows under key rules, handle orphans by policy, publish."""
    target = TableStore(spark, new_run_dir(spark, "phased-load"))
    return loads.load_phased(read_tables(spark, base, SOURCE_TABLES), target, on_orphans)


def load_resume_after_stop(spark: SparkSession, base: str) -> DataFrame:
    """Load tables not yet committed in ``target``; committed ones are skipped."""
    target = TableStore(spark, new_run_dir(spark, "resumable-load"))
    return loads.load_resumable(read_tables(spark, base, SOURCE_TABLES), target)


# -- exports -----------------------------------------------------------------
# An embedded in-memory database lives inside this job's own JVM: nothing
# listens on a port, and only this process can reach it.
EMBEDDED_DB_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def export_to_relational_db(spark: SparkSession, base: str, mode: str = "create") -> DataFrame:
    """Copy colors into a database private to this process in 1,000-row batches and read it back."""
    url = f"jdbc:derby:memory:studgrid_{uuid.uuid4().hex[:10]};create=true"
    props = {"driver": EMBEDDED_DB_DRIVER}
    colors = read_table(spark, base, "colors")
    jdbc.write_jdbc(colors, url, "colors", mode=mode, batch_size=1000, model_table="colors", properties=props)
    return jdbc.read_jdbc(spark, url, "colors", props).select(*colors.columns)


# -- streams -----------------------------------------------------------------
def _stream_dirs(spark, label):
    root = new_run_dir(spark, label)
    return TableStore(spark, root + "/tables"), root + "/checkpoint"


def report_log_stream_latest(spark: SparkSession, base: str) -> DataFrame:
    """Each report's latest run (greatest date, then log id) and distinct run count."""
    store, ckpt = _stream_dirs(spark, "log-latest")
    stream = report_stream.read_log_stream(spark, table_path(base, "report_log"))
    return report_stream.report_log_stream_latest(stream, store, ckpt)


def report_log_stream_daily_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs and summed results per report and calendar day, late rows included."""
    store, ckpt = _stream_dirs(spark, "log-daily")
    stream = report_stream.read_log_stream(spark, table_path(base, "report_log"))
    return report_stream.report_log_stream_daily_runs(stream, store, ckpt)


def report_value_change_alerts(spark: SparkSession, base: str, min_change: float = 5, min_ratio: float = 0.2) -> DataFrame:
    """Alerts on sharp moves between consecutive runs, corrected as late rows arrive."""
    store, ckpt = _stream_dirs(spark, "log-alerts")
    stream = report_stream.read_log_stream(spark, table_path(base, "report_log"))
    return report_stream.report_value_change_alerts(stream, store, ckpt, min_change, min_ratio)


def part_quantity_stream_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running line counts and quantities per part; every arriving line counts."""
    store, ckpt = _stream_dirs(spark, "part-totals")
    stream = lines_stream.read_lines_stream(spark, table_path(base, "inventory_parts"))
    return lines_stream.part_quantity_stream_totals(stream, store, ckpt)


# -- baskets and learning ------------------------------------------------------
def frequent_part_pairs(spark: SparkSession, base: str, min_support: int | None = None) -> DataFrame:
    """Part pairs held by at least ``min_support`` baskets, with confidence both ways."""
    return baskets.frequent_part_pairs(read_table(spark, base, "inventory_parts"), min_support)


def part_recommendations(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Up to ``k`` parts per inventory that it lacks, scored by association-rule confidence."""
    lines, parts = _t(spark, base, "inventory_parts", "parts")
    return baskets.part_recommendations(lines, parts, k)


def similar_inventory_pairs(spark: SparkSession, base: str, threshold: float = 0.9) -> DataFrame:
    """Inventory pairs whose (part, color) sets have Jaccard similarity >= ``threshold``."""
    return baskets.similar_inventory_pairs(read_table(spark, base, "inventory_parts"), threshold)


def part_category_classifier(spark: SparkSession, base: str) -> DataFrame:
    """A predicted category and its probability for every part (multinomial naive Bayes)."""
    return learn.part_category_classifier(*_t(spark, base, "parts", "part_categories"))


def part_name_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Parts grouped by name text with k-means over tf-idf of words and word pairs."""
    return learn.part_name_clusters(read_table(spark, base, "parts"))


def warehouse_refresh(spark: SparkSession, base: str, category_name: str = DEFAULT_CATEGORY,
                      color_name: str = DEFAULT_COLOR) -> DataFrame:
    """Run the whole chain and return one audit row per step and table."""
    t = read_tables(spark, base, SOURCE_TABLES)
    root = new_run_dir(spark, "warehouse")
    TableStore(spark, f"{root}/log").adopt("report_log", table_path(base, "report_log"))
    return refresh.warehouse_refresh(spark, t, root, category_name, color_name)


def inventory_parts_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write valid lines to ``inventory_parts_clean`` and the rest, with reasons, to a quarantine."""
    t = read_tables(spark, base, ("inventory_parts", "inventories", "parts", "colors"))
    store = TableStore(spark, new_run_dir(spark, "line-quarantine"))
    return orphan_jobs.inventory_parts_quarantine(store, t["inventory_parts"], t)


def color_year_range_check(spark: SparkSession, base: str) -> DataFrame:
    """Each color's declared first and last year against the years it is seen in sets."""
    return catalog.color_year_range_check(*_t(spark, base, "colors", "set_catalog", "inventories", "inventory_parts"))


def part_category_review(spark: SparkSession, base: str, min_confidence: float = 0.8) -> DataFrame:
    """Parts whose name points to another category with high confidence, for a catalog review."""
    return learn.part_category_review(*_t(spark, base, "parts", "part_categories"), min_confidence)


# -- named tables, part lists and schedules -------------------------------------
def publish_named_tables(spark: SparkSession, base: str, source_db: str = "source", mart_db: str = "mart") -> DataFrame:
    """Make the source tables and the mart readable by name, as two databases."""
    return publishing.publish_named_tables(spark, read_tables(spark, base, CATALOG_TABLES), source_db, mart_db)


def set_bill_of_materials(spark: SparkSession, base: str) -> DataFrame:
    """Every part and color needed to build each set, figures and nested sets included."""
    return pieces.set_bill_of_materials(
        *_t(spark, base, "set_catalog", "inventories", "inventory_sets", "inventory_minifigs", "inventory_parts"))


def fact_part_usage(spark: SparkSession, base: str, mart_db: str = "mart") -> DataFrame:
    """Publish the usage fact in the mart, in the order of years, and read it back by name."""
    usage = pieces.fact_part_usage(*_t(spark, base, "inventory_parts", "inventories", "set_catalog", "parts"))
    publish({"fact_part_usage": usage.repartitionByRange("year", "part_num").sortWithinPartitions("year", "part_num")}, mart_db)
    return spark.table(f"`{mart_db}`.fact_part_usage")


def buildable_sets(spark: SparkSession, base: str, owned: list[str] | None = None) -> DataFrame:
    """How much of every set can be built from the owned sets' pieces (default: all sets of the latest year)."""
    stock = None if owned is None else spark.createDataFrame([(n,) for n in owned], "set_num string")
    return pieces.buildable_sets(*_t(spark, base, "set_catalog", "inventories", "inventory_parts"), stock)


def figure_inventory_summary(spark: SparkSession, base: str) -> DataFrame:
    """The figures that each inventory holds."""
    return pieces.figure_inventory_summary(*_t(spark, base, "inventory_minifigs", "inventories", "minifigs"))


def report_schedule_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of days on which a report did not run."""
    return schedule.report_schedule_gaps(read_table(spark, base, "report_log"))


def append_declared_tables(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Append the source tables to declared ones, in a new database unless one is named."""
    target = database or f"declared_{uuid.uuid4().hex[:12]}"
    return appends.append_declared_tables(spark, read_tables(spark, base, CATALOG_TABLES), target)


def usage_rollups(spark: SparkSession, base: str, mart_db: str = "mart") -> DataFrame:
    """Store usage summaries in the mart, and answer every level from them."""
    summaries = rollups.usage_summaries(*_t(spark, base, "inventory_parts", "parts", "inventories", "set_catalog"))
    publish({"usage_summaries": summaries}, mart_db)
    return rollups.usage_rollups(spark.table(f"`{mart_db}`.usage_summaries"))


def repair_near_miss_keys(spark: SparkSession, base: str) -> DataFrame:
    """Repair text keys that miss their parent only by case or white space, in copies of all child tables."""
    return key_repair.repair_near_miss_keys(read_tables(spark, base, CATALOG_TABLES), new_run_dir(spark, "repaired-keys"))


def set_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write each set with its theme, pieces and figures as one JSON object."""
    built = documents.set_documents(*_t(
        spark, base, "set_catalog", "themes", "inventories", "inventory_parts", "inventory_minifigs", "parts", "colors", "minifigs"))
    return documents.publish_documents(built, new_run_dir(spark, "set-documents"))
