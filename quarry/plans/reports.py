"""Runnable jobs and reports, each a function of (spark, folder of the input tables).

The folder holds one Parquet table per input: the delivered feeds
(`cust_feed`, `cust_feed_v2`, `comm_feed`, `inbound_files`) and the text
inputs (`book_lines`, `documents`). Functions that publish tables write them
under a fresh folder of the session's shared storage (see
`sources.tables.shared_root`) and return what they published. The others
return a DataFrame that Spark runs when it is read; reports on the dimension
first compute its versions into the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import customer as cu
from quarry.operators import scd2
from quarry.operators import text_stats as ts
from quarry.operators.change_feed import change_feed
from quarry.operators.formats import format_profile
from quarry.operators.households import households
from quarry.operators.restatements import month_start_restatements as restatements
from quarry.operators.timeline import preference_timeline
from quarry.plans import customer_flow as flow
from quarry.plans import erasure, incremental, named_tables
from quarry.sources.feeds import CUSTOMER_ATTRIBUTES, FeedTables
from quarry.sources.tables import TableStore, fresh_root

DEFAULT_CUSTOMER = 1000
DEFAULT_INSTANT = "2026-01-01T00:00:00Z"


def feeds(spark: SparkSession, folder: str) -> FeedTables:
    return FeedTables(spark, folder)


def job_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, fresh_root(spark, purpose))


# ---------------------------------------------------------------- words over book lines


def book_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return ts.text_tokens(feeds(spark, folder).book_lines())


def book_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return ts.word_frequency(book_tokens(spark, folder))


def word_count_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text as lines, tokenise, count words, report the ten most frequent."""
    return ts.top_words(book_frequency(spark, folder), 10)


def distinct_word_count(spark: SparkSession, folder: str, source: str = "book_lines") -> DataFrame:
    """Number of distinct words of a text source (a table of lines with a `value` column)."""
    lines = feeds(spark, folder).table(source)
    return ts.distinct_count(ts.tokenize_lines(lines))


def hapax_words(spark: SparkSession, folder: str) -> DataFrame:
    return ts.hapax_words(book_frequency(spark, folder))


def hapax_sample_five(spark: SparkSession, folder: str) -> DataFrame:
    return ts.hapax_sample(book_frequency(spark, folder), 5)


def first_letter_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ts.first_letter_histogram(book_tokens(spark, folder))


def top_first_letters(spark: SparkSession, folder: str) -> DataFrame:
    return ts.top_first_letters(first_letter_histogram(spark, folder), 5)


def vowel_consonant_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ts.vowel_consonant_totals(first_letter_histogram(spark, folder))


def book_word_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ts.book_word_stats(feeds(spark, folder).book_lines())


def top_words_per_book(spark: SparkSession, folder: str) -> DataFrame:
    tokens = ts.tokenize_lines(feeds(spark, folder).book_lines(), "value", ["book"])
    return ts.top_words_per_group(tokens, "book", 3)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return ts.approx_distinct_count(book_tokens(spark, folder), rsd=0.01)


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent words with approximate counts, from a sketch of bounded size."""
    return ts.top_words_bounded(book_tokens(spark, folder), 10)


def word_pair_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Which words follow each other in the books, how often, and how much more often than by chance."""
    return ts.word_pairs(feeds(spark, folder).book_lines())


# ---------------------------------------------------------------- words over documents


def document_word_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ts.word_totals(ts.word_frequency(ts.document_tokens(feeds(spark, folder).documents())))


def document_top_words(spark: SparkSession, folder: str) -> DataFrame:
    return ts.top_words(ts.word_frequency(ts.document_tokens(feeds(spark, folder).documents())), 10)


# ---------------------------------------------------------------- bronze


def bronze_customer(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder)
    return cu.bronze_customer_rows(f.customer(), f.customer_v2(), f.inbound_files())


def bronze_comm(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder)
    return cu.bronze_comm_rows(f.comm(), f.inbound_files())


def bronze_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all customer files into a new bronze table and return it (a rerun adds nothing)."""
    store = job_store(spark, "bronze_customer_load")
    flow.load_bronze_customer(store, feeds(spark, folder))
    return store.read(flow.BRONZE_CUSTOMER).select(*cu.BRONZE_CUSTOMER_COLUMNS)


def bronze_comm_load(spark: SparkSession, folder: str) -> DataFrame:
    store = job_store(spark, "bronze_comm_load")
    flow.load_bronze_comm(store, feeds(spark, folder))
    return store.read(flow.BRONZE_COMM).select(*cu.BRONZE_COMM_COLUMNS)


def bronze_schema_evolve_append(spark: SparkSession, folder: str) -> DataFrame:
    """A table of the older layout gains the newer layout's rows and its extra column."""
    f = feeds(spark, folder)
    store = job_store(spark, "bronze_schema_evolve_append")
    store.replace("customer_raw", f.customer())
    store.append("customer_raw", f.customer_v2())
    return store.read("customer_raw")


def bronze_preview_customer(spark: SparkSession, folder: str) -> DataFrame:
    order = ["cust_id", "source_file", "event_ts", "event_type", "first_name", "last_name", "email", "phone",
             "addr_city", "addr_state", "addr_postal", "loyalty_tier", "ingest_ts"]
    return cu.preview_sorted(bronze_customer(spark, folder), order, 20)


def bronze_preview_comm(spark: SparkSession, folder: str) -> DataFrame:
    order = ["cust_id", "source_file", "event_ts", "event_type", "reach_via", "ingest_ts"]
    return cu.preview_sorted(bronze_comm(spark, folder), order, 20)


def inbound_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder)
    return cu.file_audit(f.inbound_files(), [f.customer(), f.customer_v2(), f.comm()])


def repeat_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return cu.repeated_rows(feeds(spark, folder).customer())


def bronze_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Formats of all text columns of both bronze tables."""
    customer = format_profile(bronze_customer(spark, folder), "bronze_cust")
    return customer.unionByName(format_profile(bronze_comm(spark, folder), "bronze_comm"))


# ---------------------------------------------------------------- silver customer


def customer_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return cu.normalize_customer(bronze_customer(spark, folder))


def customer_tagged(spark: SparkSession, folder: str) -> DataFrame:
    return cu.tag_customer(customer_normalized(spark, folder))


def customer_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return cu.quarantine_customer(customer_tagged(spark, folder))


def quarantine_customer_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer quarantine table and return it."""
    store = job_store(spark, "quarantine_customer")
    store.replace(flow.QUARANTINE_CUSTOMER, customer_quarantine(spark, folder))
    return store.read(flow.QUARANTINE_CUSTOMER)


def customer_silver(spark: SparkSession, folder: str) -> DataFrame:
    return cu.silver_customer(customer_tagged(spark, folder))


def silver_customer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze, then write silver and quarantine (a rerun replaces them, never doubles)."""
    store = job_store(spark, "silver_customer_build")
    flow.load_bronze_customer(store, feeds(spark, folder))
    flow.build_silver_customer(store)
    return store.read(flow.SILVER_CUSTOMER)


def dq_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cu.reason_counts(customer_quarantine(spark, folder))


def dq_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return cu.file_rule_report(customer_tagged(spark, folder))


def quarantine_reason_trend(spark: SparkSession, folder: str) -> DataFrame:
    return cu.reason_trend(customer_quarantine(spark, folder))


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Run bronze and silver for both feeds, then check bronze = silver + quarantine per feed."""
    store = job_store(spark, "feed_reconciliation")
    f = feeds(spark, folder)
    flow.load_bronze_customer(store, f)
    flow.load_bronze_comm(store, f)
    flow.build_silver_customer(store)
    flow.build_silver_comm(store)
    return flow.reconciliation(store)


# ---------------------------------------------------------------- comm and referential checks


def comm_tagged(spark: SparkSession, folder: str) -> DataFrame:
    return cu.tag_comm(bronze_comm(spark, folder))


def fk_parent_keys(spark: SparkSession, folder: str) -> DataFrame:
    return cu.parent_keys(customer_silver(spark, folder))


def comm_classified(spark: SparkSession, folder: str) -> DataFrame:
    return cu.classify_comm(comm_tagged(spark, folder), fk_parent_keys(spark, folder))


def fk_checked(spark: SparkSession, folder: str) -> DataFrame:
    return cu.fk_check(comm_classified(spark, folder))


def fk_orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cu.fk_orphans(comm_classified(spark, folder))


def comm_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return cu.quarantine_comm(comm_classified(spark, folder))


def quarantine_comm_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the comm quarantine table and return it."""
    store = job_store(spark, "quarantine_comm")
    store.replace(flow.QUARANTINE_COMM, comm_quarantine(spark, folder))
    return store.read(flow.QUARANTINE_COMM)


def comm_silver(spark: SparkSession, folder: str) -> DataFrame:
    return cu.silver_comm(comm_classified(spark, folder))


def silver_comm_build(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze both feeds, silver customer, then silver comm and its quarantine."""
    store = job_store(spark, "silver_comm_build")
    f = feeds(spark, folder)
    flow.load_bronze_customer(store, f)
    flow.load_bronze_comm(store, f)
    flow.build_silver_customer(store)
    flow.build_silver_comm(store)
    return store.read(flow.SILVER_COMM)


def fk_orphan_causes(spark: SparkSession, folder: str) -> DataFrame:
    return cu.orphan_causes(fk_orphan_rows(spark, folder), customer_quarantine(spark, folder))


def comm_quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cu.reason_counts(comm_quarantine(spark, folder))


# ---------------------------------------------------------------- dimension


def dimension(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.build_dimension(customer_silver(spark, folder))


def linked_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension with the attributes of each customer's previous version."""
    return scd2.build_dimension(customer_silver(spark, folder), previous=CUSTOMER_ATTRIBUTES)


def scd2_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.dedup_events(customer_silver(spark, folder))


def scd2_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.intervals(dimension(spark, folder))


def customer_dimension_build(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze and silver, then rebuild and replace the dimension and return it."""
    store = job_store(spark, "customer_dimension_build")
    flow.load_bronze_customer(store, feeds(spark, folder))
    flow.build_silver_customer(store)
    flow.build_dimension(store)
    return store.read(flow.DIMENSION).select(*scd2.DIMENSION_COLUMNS)


def customer_history_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole customer flow over all files; returns the published dimension."""
    store = job_store(spark, "customer_history_refresh")
    return flow.refresh_all(store, feeds(spark, folder)).select(*scd2.DIMENSION_COLUMNS)


def named_table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the customer flow, publish its seven tables by name, and count each from another session."""
    store = job_store(spark, "named_table_overview")
    flow.refresh_all(store, feeds(spark, folder))
    named_tables.publish(store)
    return named_tables.overview(spark.newSession())


def customer_erasure(spark: SparkSession, folder: str, ids: tuple[int, ...] = (DEFAULT_CUSTOMER,)) -> DataFrame:
    """Refresh the customer flow, then erase the customers `ids` from all of its tables; reports rows by table."""
    store = job_store(spark, "customer_erasure")
    flow.refresh_all(store, feeds(spark, folder))
    return erasure.erase_customers(store, ids)


def customer_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the customer files batch by batch; the run stops after two batches and is resumed."""
    store = job_store(spark, "customer_incremental_merge")
    f = feeds(spark, folder)
    incremental.merge_landed_files(store, f, max_batches=2)
    incremental.merge_landed_files(store, f)
    return incremental.merged_dimension(store)


def scd2_current(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.current_versions(dimension(spark, folder))


def scd2_history_lookup(spark: SparkSession, folder: str, cust_id: int = DEFAULT_CUSTOMER) -> DataFrame:
    return scd2.history_of(dimension(spark, folder), cust_id)


def scd2_as_of(spark: SparkSession, folder: str, instant: str = DEFAULT_INSTANT) -> DataFrame:
    t = F.to_timestamp(F.lit(instant), "yyyy-MM-dd'T'HH:mm:ssX")
    return scd2.as_of(dimension(spark, folder), t)


def active_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with a valid version at the start of each month: the dimension's point-in-time size."""
    return scd2.active_by_month(dimension(spark, folder))


def customer_month_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension versions valid at the start of a month, each with the first and last such month."""
    return scd2.month_snapshots(dimension(spark, folder))


def zero_length_versions(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.zero_length(dimension(spark, folder))


def scd2_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.change_log(linked_dimension(spark, folder))


def attribute_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each customer attribute changes between consecutive versions."""
    return scd2.attribute_change_counts(scd2.change_log(linked_dimension(spark, folder)))


def email_domain_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers per e-mail domain."""
    return scd2.email_domains(scd2.latest_versions(customer_silver(spark, folder)))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.late_arrivals(dimension(spark, folder))


def dimension_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Breaches of the dimension's invariants; raises when there is any."""
    return flow.check_dimension(dimension(spark, folder))


def insert_order_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.insert_order_anomalies(linked_dimension(spark, folder))


def customer_changes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.changes_per_day(scd2.dedup_events(customer_silver(spark, folder)))


def top_changing_customers(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.top_changing(scd2.dedup_events(customer_silver(spark, folder)), 20)


def current_customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.customers_by(scd2.latest_versions(customer_silver(spark, folder)), "addr_state")


# ---------------------------------------------------------------- contact preference history


def comm_preference_history(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.preference_history(comm_silver(spark, folder))


def comm_preference_as_of(spark: SparkSession, folder: str, instant: str = DEFAULT_INSTANT) -> DataFrame:
    """Each customer's channel version valid at `instant` (ISO 8601 with offset)."""
    t = F.to_timestamp(F.lit(instant), "yyyy-MM-dd'T'HH:mm:ssX")
    return scd2.as_of(comm_preference_history(spark, folder), t)


def comm_preference_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every switch of a customer's preferred channel, with the channel before and after."""
    return scd2.preference_changes(comm_silver(spark, folder))


def comm_current_preference(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.latest_preferences(comm_silver(spark, folder))


def customer_contact_view(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.contact_view(scd2.latest_versions(customer_silver(spark, folder)), comm_current_preference(spark, folder))


def reach_via_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.customers_by(comm_current_preference(spark, folder), "reach_via")


def customer_preference_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """What was known about each customer, and how to reach them, at any time."""
    return preference_timeline(dimension(spark, folder), comm_preference_history(spark, folder))


def customer_households(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers grouped by shared phone numbers and e-mail addresses."""
    return households(scd2.latest_versions(customer_silver(spark, folder)))


def month_start_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How far late files have since changed the dimension as it stood at each month start."""
    return restatements(customer_silver(spark, folder))


def customer_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension versions that each delivery added or altered, for copies of the history kept elsewhere."""
    return change_feed(customer_silver(spark, folder))
