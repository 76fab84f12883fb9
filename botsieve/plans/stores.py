"""Jobs over the stored registry and blocklist: compaction, upsert, rescoring, expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import render
from ..operators import blocklist as bl
from ..operators import detection as det
from ..operators import profiles as prof
from ..operators import registry as reg
from ..operators.ranges import fewest_ranges
from ..operators.sets import expiring_set as expiring_set_op
from ..session import run_folder
from ..settings import BLOCKLIST_PREFIX, BOTS_SET, DEFAULT_TTL_SECONDS, LOGS_SET, RuleLimits
from ..sinks import blocklist as blocklist_sink
from ..sinks import keyvalue
from ..sinks import registry as registry_sink
from ..sources import tables
from ..streaming.detection import ProfileFanOut
from .common import click_event_rows, prepare
from .detection import SCORED_CTE
from .profiles import SLIDING_CTE

PROFILE_COLUMNS = ("ip", "window_start", "window_end", "events", "clicks", "views", "category_ids")
ENTRY_COLUMNS = ("key", "ip", "value", "blocked_at", "expires_at")


def _compacted(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return reg.compact(tables.registry_profiles(spark, folder))


def registry_compaction(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The registry rewritten with one row per address and window."""
    path = target or f"{run_folder(spark, 'registry_compaction')}/registry"
    _compacted(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def registry_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Stored profiles re-scored under every stored preset with 10/5-minute windows."""
    presets = [p for p in det.load_presets(tables.rule_presets(spark, folder))
               if p.window_minutes == 10 and p.slide_minutes == 5]
    profiles = _compacted(spark, folder)
    if not presets:
        return profiles.select(F.lit(None).cast("long").alias("preset_id"), "ip", "window_start",
                               "window_end", F.lit(None).cast("int").alias("score")).limit(0)
    per_preset = profiles.withColumn("preset_id", F.explode(F.array(*[F.lit(p.preset_id) for p in presets])))
    scored = det.score_per_preset(per_preset, presets, n_categories=F.size("category_ids"))
    return scored.where(F.col("score") > 0).select(
        F.col("preset_id").cast("long"), "ip", "window_start", "window_end", "score")


def registry_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Fresh sliding profiles merged into the stored registry; the merged table is written."""
    fresh = prof.sliding_profiles(click_event_rows(spark, folder))
    merged = reg.upsert(_compacted(spark, folder), fresh)
    path = target or f"{run_folder(spark, 'registry_upsert')}/registry"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_registry(spark: SparkSession, folder: str, target: str | None = None, batch_id: int = 0) -> DataFrame:
    """Sliding profiles appended to a registry partitioned by window date, then read back."""
    profiles = prof.sliding_profiles(click_event_rows(spark, folder))
    path = target or f"{run_folder(spark, 'write_registry')}/registry"
    registry_sink.write_profiles(profiles, path, batch_id)
    return registry_sink.read_profiles(spark, path).select(*PROFILE_COLUMNS, "window_date")


def expiring_set(spark: SparkSession, folder: str, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Profile texts added to sets ``logs`` and ``bots`` as the stored registry is replayed."""
    scored = det.score_profiles(_compacted(spark, folder), RuleLimits())
    text = render.profile_summary()
    writes = scored.select(F.lit(LOGS_SET).alias("set_name"), text.alias("member"),
                           F.col("window_end").alias("added_at")).unionByName(
        scored.where(F.col("score") > 0).select(F.lit(BOTS_SET).alias("set_name"), text.alias("member"),
                                                F.col("window_end").alias("added_at")))
    return expiring_set_op(writes, ttl_seconds)


def _verdict_writes(spark: SparkSession, folder: str, limits: RuleLimits = RuleLimits()) -> DataFrame:
    bots = det.detect_bots(prof.sliding_profiles(click_event_rows(spark, folder)), limits)
    return bl.verdict_writes(bots, BLOCKLIST_PREFIX)


def expiring_blocklist(spark: SparkSession, folder: str, ttl_seconds: int = DEFAULT_TTL_SECONDS,
                       refresh: bool = False) -> DataFrame:
    """One blocklist entry per accepted bot verdict; first write wins (or ``refresh`` extends)."""
    writes = _verdict_writes(spark, folder)
    entries = bl.refreshed_entries(writes, ttl_seconds) if refresh else bl.first_write_wins(writes, ttl_seconds)
    return entries.select("key", "ip", "blocked_at", "expires_at")


def blocklist_refresh(spark: SparkSession, folder: str, ttl_seconds: int = 900) -> DataFrame:
    """The expiring blocklist when each new verdict extends a live entry, so that a steady bot stays blocked."""
    return expiring_blocklist(spark, folder, ttl_seconds, refresh=True)


def blocklist_merge(spark: SparkSession, folder: str, ttl_seconds: int = DEFAULT_TTL_SECONDS,
                    target: str | None = None) -> DataFrame:
    """New bot verdicts added to the existing blocklist history, honouring live entries.

    The history (exact copies once) and the newly accepted entries are
    written to ``target`` as batches 0 and 1 of one table; the newly accepted
    entries are returned.
    """
    existing = tables.blocklist_entries(spark, folder).distinct()
    accepted = bl.first_write_wins(_verdict_writes(spark, folder), ttl_seconds,
                                   existing.select("key", "ip", "blocked_at", "expires_at"))
    path = target or f"{run_folder(spark, 'blocklist_merge')}/blocklist"
    blocklist_sink.write_entries(existing, path, 0)
    blocklist_sink.write_entries(accepted, path, 1)
    appended = blocklist_sink.read_entries(spark, path).where("batch_id = 1")
    return appended.select("key", "ip", "blocked_at", "expires_at")


def blocklist_live_at(spark: SparkSession, folder: str, as_of: str = "2026-03-02 03:00:06") -> DataFrame:
    """Blocklist entries alive at ``as_of`` (UTC)."""
    prepare(spark)
    entries = tables.blocklist_entries(spark, folder).select(*ENTRY_COLUMNS)
    return bl.live_at(entries, as_of)


def blocklist_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per address, maximal periods on any blocklist."""
    prepare(spark)
    return bl.timeline(tables.blocklist_entries(spark, folder).select(*ENTRY_COLUMNS))


def firewall_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Every address that was ever blocked, as the fewest network ranges that hold no other address."""
    prepare(spark)
    return fewest_ranges(tables.blocklist_entries(spark, folder))


def blocked_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per address with events: how many of its events arrived while it was on any blocklist.

    Shows how much bot traffic the blocklist would have turned away, using
    the stored blocklist history merged into per-address blocked periods.
    """
    periods = bl.timeline(tables.blocklist_entries(spark, folder).select(*ENTRY_COLUMNS))
    events = click_event_rows(spark, folder, keep=("received_at",))
    return bl.blocked_arrivals(events, periods)


def blocklist_rebuild_from_registry(spark: SparkSession, folder: str, ttl_seconds: int = DEFAULT_TTL_SECONDS,
                                    target: str | None = None) -> DataFrame:
    """Blocklist history rebuilt from the compacted registry and written as a table."""
    bots = det.detect_bots(_compacted(spark, folder), RuleLimits())
    entries = bl.first_write_wins(bl.verdict_writes(bots, BLOCKLIST_PREFIX), ttl_seconds)
    path = target or f"{run_folder(spark, 'blocklist_rebuild_from_registry')}/blocklist"
    entries.select(*ENTRY_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def profile_fan_out(spark: SparkSession, folder: str, ttl_seconds: int = DEFAULT_TTL_SECONDS,
                    batch_id: int = 0, target: str | None = None) -> DataFrame:
    """One pass over sliding profiles writes the registry and the blocklist; returns the blocklist.

    The same handler serves as the ``foreachBatch`` of the streaming job;
    running it again for the same ``batch_id`` leaves both outputs unchanged.
    """

    base = target or run_folder(spark, "profile_fan_out")
    profiles = prof.sliding_profiles(click_event_rows(spark, folder))
    fan_out = ProfileFanOut(f"{base}/registry", f"{base}/blocklist", RuleLimits(), ttl_seconds)
    fan_out(profiles, batch_id)
    return blocklist_sink.read_entries(spark, f"{base}/blocklist").select(*ENTRY_COLUMNS)


def write_key_value(spark: SparkSession, folder: str, ttl_seconds: int = DEFAULT_TTL_SECONDS,
                    factory=keyvalue.RecordingClient) -> DataFrame:
    """Set members and blocklist entries from the stored registry, delivered from the workers.

    ``factory`` builds a store client for each task.  Returns the requests sent.
    """
    scored = det.score_profiles(_compacted(spark, folder), RuleLimits())
    text = render.profile_summary()
    members = scored.select(F.lit("member").alias("kind"), F.lit(LOGS_SET).alias("name"), text.alias("value")) \
        .unionByName(scored.where(F.col("score") > 0).select(
            F.lit("member").alias("kind"), F.lit(BOTS_SET).alias("name"), text.alias("value")))
    entries = bl.first_write_wins(bl.verdict_writes(scored.where(F.col("score") > 0), BLOCKLIST_PREFIX), ttl_seconds)
    commands = members.unionByName(entries.select(F.lit("entry").alias("kind"), F.col("key").alias("name"), "value"))
    log = keyvalue.request_log(f"{run_folder(spark, 'write_key_value')}/requests")
    keyvalue.deliver(commands, factory, ttl_seconds, log)
    return log.of_batch(spark, 0)


# DuckDB statements of what the jobs above return (default limits, 10 s lifetime).
COMPACTED_CTE = """
ranked AS (
    SELECT ip, window_start, window_end, events, clicks, views, list_sort(category_ids) AS category_ids, batch_id,
           row_number() OVER (PARTITION BY ip, window_start, window_end
                              ORDER BY batch_id DESC, events DESC, clicks DESC, views DESC, list_sort(category_ids) DESC) AS rn
    FROM registry_profiles
),
compacted AS (
    SELECT ip, window_start, window_end, events, clicks, views, category_ids, batch_id FROM ranked WHERE rn = 1
),
cscored AS (
    SELECT *, (events > 1000)::INT + (views = 0 OR clicks >= 4 * views)::INT + (len(category_ids) > 5)::INT AS score
    FROM compacted
)"""

REGISTRY_COMPACTION_SQL = "WITH" + COMPACTED_CTE + "\nSELECT * FROM compacted"

REGISTRY_RESCORE_SQL = "WITH" + COMPACTED_CTE + """
SELECT * FROM (
    SELECT p.preset_id, c.ip, c.window_start, c.window_end,
           ((c.events > p.event_limit)::INT
            + (c.views = 0 OR c.clicks // CASE WHEN c.views = 0 THEN NULL ELSE c.views END > p.ratio_limit)::INT
            + (len(c.category_ids) > p.category_limit)::INT) AS score
    FROM compacted c, rule_presets p
    WHERE p.window_minutes = 10 AND p.slide_minutes = 5
) WHERE score > 0"""

REGISTRY_UPSERT_SQL = "WITH" + COMPACTED_CTE + "," + SLIDING_CTE + """
SELECT coalesce(f.ip, s.ip) AS ip, coalesce(f.window_start, s.window_start) AS window_start,
       coalesce(f.window_end, s.window_end) AS window_end,
       CASE WHEN f.ip IS NOT NULL THEN f.events ELSE s.events END AS events,
       CASE WHEN f.ip IS NOT NULL THEN f.clicks ELSE s.clicks END AS clicks,
       CASE WHEN f.ip IS NOT NULL THEN f.views ELSE s.views END AS views,
       CASE WHEN f.ip IS NOT NULL THEN f.category_ids ELSE s.category_ids END AS category_ids,
       CASE WHEN f.ip IS NOT NULL THEN 'events' ELSE 'registry' END AS source
FROM compacted s FULL OUTER JOIN prof f
  ON s.ip = f.ip AND s.window_start = f.window_start AND s.window_end = f.window_end"""

BLOCKLIST_LIVE_AT_SQL = """
SELECT DISTINCT key, ip, value, blocked_at, expires_at FROM blocklist_entries
WHERE blocked_at <= TIMESTAMPTZ '2026-03-02 03:00:06+00' AND TIMESTAMPTZ '2026-03-02 03:00:06+00' < expires_at"""

BLOCKLIST_TIMELINE_SQL = """
WITH d AS (SELECT DISTINCT key, ip, value, blocked_at, expires_at FROM blocklist_entries),
o AS (
    SELECT *, max(expires_at) OVER (PARTITION BY ip ORDER BY blocked_at, expires_at
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM d
),
g AS (
    SELECT *, sum(CASE WHEN prev_end IS NULL OR blocked_at > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip ORDER BY blocked_at, expires_at ROWS UNBOUNDED PRECEDING) AS grp
    FROM o
)
SELECT ip, min(blocked_at) AS blocked_from, max(expires_at) AS blocked_until, count(*)::BIGINT AS entries
FROM g GROUP BY ip, grp"""

# First write wins, as a recursive walk over each key's items in time order.
# Items of kind 0 are existing entries (they block while alive), kind 1 are writes.
_FOLD = """
items AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY t, kind, t_end) AS rn FROM all_items
),
walk AS (
    SELECT key, rn, t, t_end AS exp, kind = 1 AS accepted FROM items WHERE rn = 1
    UNION ALL
    SELECT i.key, i.rn, i.t,
           CASE WHEN i.kind = 0 THEN greatest(w.exp, i.t_end)
                WHEN i.t >= w.exp THEN i.t_end ELSE w.exp END,
           i.kind = 1 AND i.t >= w.exp
    FROM walk w JOIN items i ON i.key = w.key AND i.rn = w.rn + 1
)"""

_WRITES_FROM_SCORED = """
all_items AS (
    SELECT 'bots_' || ip AS key, ip,
           'ip: ' || ip || ', event rate: ' || events || ', clicks: ' || clicks || ', views: ' || views
           || ', categories: ' || len(category_ids) AS value,
           window_end AS t, window_end + INTERVAL 10 SECOND AS t_end, 1 AS kind
    FROM {source} WHERE score > 0
),"""

EXPIRING_BLOCKLIST_SQL = "WITH RECURSIVE" + SCORED_CTE + "," + \
    _WRITES_FROM_SCORED.format(source="scored") + _FOLD + """
SELECT i.key, i.ip, i.t AS blocked_at, i.t_end AS expires_at
FROM walk w JOIN items i USING (key, rn) WHERE w.accepted"""

BLOCKLIST_REFRESH_SQL = "WITH" + SCORED_CTE + """,
bot AS (
    SELECT ip, window_end AS t, lag(window_end) OVER (PARTITION BY ip ORDER BY window_end) AS before
    FROM scored WHERE score > 0
),
numbered AS (
    SELECT *, sum(CASE WHEN before IS NULL OR t >= before + INTERVAL 900 SECOND THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip ORDER BY t) AS entry
    FROM bot
)
SELECT 'bots_' || ip AS key, ip, min(t) AS blocked_at, max(t) + INTERVAL 900 SECOND AS expires_at
FROM numbered GROUP BY ip, entry"""

PROFILE_FAN_OUT_SQL = "WITH RECURSIVE" + SCORED_CTE + "," + \
    _WRITES_FROM_SCORED.format(source="scored") + _FOLD + """
SELECT i.key, i.ip, i.value, i.t AS blocked_at, i.t_end AS expires_at
FROM walk w JOIN items i USING (key, rn) WHERE w.accepted"""

BLOCKLIST_REBUILD_FROM_REGISTRY_SQL = "WITH RECURSIVE" + COMPACTED_CTE + "," + \
    _WRITES_FROM_SCORED.format(source="cscored") + _FOLD + """
SELECT i.key, i.ip, i.value, i.t AS blocked_at, i.t_end AS expires_at
FROM walk w JOIN items i USING (key, rn) WHERE w.accepted"""

BLOCKLIST_MERGE_SQL = "WITH RECURSIVE" + SCORED_CTE + "," + \
    _WRITES_FROM_SCORED.format(source="scored").replace("    FROM scored WHERE score > 0\n),", """    FROM scored WHERE score > 0
    UNION ALL
    SELECT DISTINCT key, ip, NULL, blocked_at, expires_at, 0 FROM blocklist_entries
),""") + _FOLD + """
SELECT i.key, i.ip, i.t AS blocked_at, i.t_end AS expires_at
FROM walk w JOIN items i USING (key, rn) WHERE w.accepted"""

# Members of expiring sets from their "writes": a set lives on while writes are less than 10 s apart.
SET_MEMBERS = """,
times AS (SELECT DISTINCT set_name, t FROM writes),
lives AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR t >= prev + INTERVAL 10 SECOND THEN 1 ELSE 0 END)
              OVER (PARTITION BY set_name ORDER BY t ROWS UNBOUNDED PRECEDING) AS life
    FROM (SELECT *, lag(t) OVER (PARTITION BY set_name ORDER BY t) AS prev FROM times)
),
ends AS (SELECT set_name, life, max(t) + INTERVAL 10 SECOND AS expires_at FROM lives GROUP BY ALL)
SELECT w.set_name, w.member, min(w.t) AS added_at, e.expires_at
FROM writes w JOIN lives l USING (set_name, t) JOIN ends e USING (set_name, life)
GROUP BY w.set_name, w.member, l.life, e.expires_at"""

EXPIRING_SET_SQL = "WITH" + COMPACTED_CTE + """,
writes AS (
    SELECT 'logs' AS set_name, 'ip: ' || ip || ', event rate: ' || events || ', clicks: ' || clicks
           || ', views: ' || views || ', categories: ' || len(category_ids) AS member, window_end AS t
    FROM cscored
    UNION ALL
    SELECT 'bots', 'ip: ' || ip || ', event rate: ' || events || ', clicks: ' || clicks
           || ', views: ' || views || ', categories: ' || len(category_ids), window_end
    FROM cscored WHERE score > 0
)""" + SET_MEMBERS

WRITE_REGISTRY_SQL = "WITH" + SLIDING_CTE + """
SELECT *, (window_start AT TIME ZONE 'UTC')::DATE AS window_date FROM prof"""

BLOCKED_TRAFFIC_SQL = """
WITH ev AS (
    SELECT ip, received_at FROM click_events
    WHERE unix_time IS NOT NULL AND category_id IS NOT NULL AND ip IS NOT NULL AND type IS NOT NULL
),
entries AS (SELECT DISTINCT key, ip, value, blocked_at, expires_at FROM blocklist_entries),
totals AS (SELECT ip, count(*)::BIGINT AS events FROM ev GROUP BY ip),
hits AS (
    SELECT ev.ip, count(DISTINCT (ev.received_at, ev.rowid)) AS n
    FROM (SELECT *, row_number() OVER () AS rowid FROM ev) ev
    JOIN entries e ON e.ip = ev.ip AND e.blocked_at <= ev.received_at AND ev.received_at < e.expires_at
    GROUP BY ev.ip
)
SELECT t.ip, t.events, coalesce(h.n, 0)::BIGINT AS blocked_events, coalesce(h.n, 0) / t.events AS blocked_share
FROM totals t LEFT JOIN hits h USING (ip)"""
