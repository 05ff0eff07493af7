"""Sequence analytics over entity histories: patterns, splits, funnels, trees and fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import session
from reelhouse.functions import payload as P
from reelhouse.functions.headers import headers_get
from reelhouse.functions.instants import at_most, millis_between
from reelhouse.operators import metrics as M
from reelhouse.operators import patterns as PT
from reelhouse.operators.dedup import latest_entity, latest_raw
from reelhouse.operators.elements import ElementPattern, element, match_first
from reelhouse.operators.journeys import occurrences
from reelhouse.operators.sequencing import previous_position, running_count
from reelhouse.tables import ENTITY_ORDER, read_table

ENTITY = ["entity_type", "entity_id"]
_COLS = ["entity_type", "entity_id", "topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "recorded_at",
         "message_type"]


def _kept(spark: SparkSession, root: str, entity_type: str, with_value: bool = False) -> DataFrame:
    session.configure(spark)
    df = read_table(spark, root, "entity_records").where(F.col("entity_type") == entity_type)
    return latest_entity(df.select(*_COLS, *(["kafka_value"] if with_value else [])))


def entity_sequences(spark: SparkSession, root: str, entity_type: str, with_value: bool = False,
                     materialize: bool = True) -> PT.Sequences:
    """Deduplicated entity histories in entity order, event name = message label.

    ``materialize`` checkpoints the ranked events for jobs that read them in
    several branches; a job that reads them once skips the write.
    """
    return PT.Sequences.build(_kept(spark, root, entity_type, with_value), ENTITY, ENTITY_ORDER,
                              F.col("message_type"), materialize=materialize)


def _device_alert_reboot(spark: SparkSession, root: str, with_value: bool = False):
    seqs = entity_sequences(spark, root, "device", with_value)
    return seqs, PT.run_then_target(seqs, "alert", "reboot")


def build_sequences(spark: SparkSession, root: str) -> DataFrame:
    """One ordered event sequence per user with names, times and top-level payload fields as dims."""
    seqs = entity_sequences(spark, root, "user", with_value=True)
    text = P.payload_string("kafka_value")
    dims = (F.when(F.col("kafka_value").isNull(), F.create_map().cast("map<string,string>"))
            .when(P.is_json_object("kafka_value"), P.top_level_map("kafka_value"))
            .otherwise(F.create_map(F.lit("value_raw"), text)))
    return seqs.events.select("entity_id", "pos", "name", "kafka_timestamp", "topic", "kafka_partition",
                              "kafka_offset", dims.alias("dims"))


def pattern_match(spark: SparkSession, root: str) -> DataFrame:
    """Per device: the first run of alerts later followed by a reboot, with tag ranges."""
    _, tags = _device_alert_reboot(spark, root)
    return tags.select("entity_id", "seq_len", "matched", "a_from", "a_to", "g_from", "g_to", "r_from", "r_to")


def pattern_filter(spark: SparkSession, root: str) -> DataFrame:
    """Devices whose first alert-to-reboot occurrence has at least two alerts."""
    _, tags = _device_alert_reboot(spark, root)
    kept = tags.where(F.col("matched") & ((F.col("a_to") - F.col("a_from")) >= 2))
    return kept.select("entity_id", (F.col("a_to") - F.col("a_from")).cast("int").alias("a_len"), "seq_len")


def pattern_set_dims(spark: SparkSession, root: str) -> DataFrame:
    """Per device: alerts before the reboot, time from first alert to reboot and the highest alert level."""
    seqs, tags = _device_alert_reboot(spark, root, with_value=True)
    e = seqs.events.join(tags.where("matched").select(*ENTITY, "a_from", "a_to", "r_from"), on=ENTITY)
    level = P.json_number("kafka_value", "$.alert.level")
    in_a = (F.col("pos") >= F.col("a_from")) & (F.col("pos") < F.col("a_to"))
    per = e.groupBy(*ENTITY).agg(
        F.max(F.when(F.col("pos") == F.col("a_from"), F.col("kafka_timestamp"))).alias("a_ts"),
        F.max(F.when(F.col("pos") == F.col("r_from"), F.col("kafka_timestamp"))).alias("r_ts"),
        F.max(F.when(in_a, level)).alias("max_level"))
    out = tags.join(per, on=ENTITY, how="left")
    m = F.col("matched")
    return out.select("entity_id",
                      F.when(m, F.col("a_to") - F.col("a_from")).cast("int").alias("alerts_before_reboot"),
                      F.when(m, millis_between("r_ts", "a_ts")).alias("time_to_reboot_ms"),
                      F.when(m, F.col("max_level")).alias("max_level"))


def seq_result_annotated(spark: SparkSession, root: str) -> DataFrame:
    """Every device event with its match flag, tag and elapsed time on each tag's last event."""
    seqs, tags = _device_alert_reboot(spark, root)
    e = seqs.events.join(tags.select(*ENTITY, "a_from", "a_to", "g_from", "g_to", "r_from", "r_to"), on=ENTITY)
    e = e.withColumn("tag", PT.tag_of_position(e, ["A", "G", "R"]))
    spans = e.where(F.col("tag").isNotNull()).groupBy(*ENTITY, "tag").agg(
        F.max("pos").alias("_last"), F.min("kafka_timestamp").alias("_t0"), F.max("kafka_timestamp").alias("_t1"))
    e = e.join(spans, on=[*ENTITY, "tag"], how="left")
    in_match = F.coalesce((F.col("pos") >= F.col("a_from")) & (F.col("pos") < F.col("r_to")), F.lit(False))
    elapsed = F.when(F.col("pos") == F.col("_last"), millis_between("_t1", "_t0"))
    return e.select("entity_id", "pos", "kafka_partition", "kafka_offset", "topic", in_match.alias("in_match"),
                    "tag", elapsed.alias("elapsed_ms"))


def seq_result_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per device: matched flag, length and the map of tag name to half-open range."""
    _, tags = _device_alert_reboot(spark, root)

    def rng(lo, hi):
        return F.struct(lo.cast("int").alias("from"), hi.cast("int").alias("to"))

    c = F.col
    matched_map = F.map_from_arrays(
        F.array(*[F.lit(x) for x in ["A", "G", "R", "MATCHED", "PREFIX", "SUFFIX", "SEQ"]]),
        F.array(rng(c("a_from"), c("a_to")), rng(c("g_from"), c("g_to")), rng(c("r_from"), c("r_to")),
                rng(c("a_from"), c("r_to")), rng(F.lit(0), c("a_from")), rng(c("r_to"), c("seq_len")),
                rng(F.lit(0), c("seq_len"))))
    seq_only = F.map_from_arrays(F.array(F.lit("SEQ")), F.array(rng(F.lit(0), c("seq_len"))))
    return tags.select("entity_id", "matched", "seq_len",
                       F.when(c("matched"), matched_map).otherwise(seq_only).alias("tags"))


def seq_result_events(spark: SparkSession, root: str) -> DataFrame:
    """Original device records left after removing the gap between the alerts and the reboot."""
    seqs, tags = _device_alert_reboot(spark, root)
    e = seqs.events.join(tags.select(*ENTITY, "g_from", "g_to"), on=ENTITY)
    in_gap = F.coalesce((F.col("pos") >= F.col("g_from")) & (F.col("pos") < F.col("g_to")), F.lit(False))
    shift = F.when(F.col("g_from").isNotNull() & (F.col("pos") >= F.col("g_to")),
                   F.col("g_to") - F.col("g_from")).otherwise(F.lit(0))
    return e.where(~in_gap).select("entity_id", (F.col("pos") - shift).cast("int").alias("pos"), "topic",
                                   "kafka_partition", "kafka_offset", "kafka_timestamp", "message_type")


def match_across_entities(spark: SparkSession, root: str) -> DataFrame:
    """The alert-to-reboot pattern over all devices: totals, per-tag event counts, example ids."""
    _, tags = _device_alert_reboot(spark, root)
    m = F.col("matched")

    def total(expr):
        return F.coalesce(F.sum(F.when(m, expr)), F.lit(0)).cast("bigint")

    totals = tags.agg(
        F.count(F.lit(1)).alias("sequences"), F.count_if(m).cast("bigint").alias("matched"),
        total(F.col("a_to") - F.col("a_from")).alias("a_events"),
        total(F.col("g_to") - F.col("g_from")).alias("g_events"),
        total(F.col("r_to") - F.col("r_from")).alias("r_events"),
        total(F.col("a_from")).alias("prefix_events"),
        total(F.col("seq_len") - F.col("r_to")).alias("suffix_events"))
    examples = tags.where(m).select("entity_id").orderBy("entity_id").limit(5).agg(
        F.coalesce(F.array_sort(F.collect_list("entity_id")), F.array().cast("array<string>")).alias("examples"))
    return totals.select("*", examples.scalar().alias("examples"))


def pattern_model(spark: SparkSession, root: str) -> DataFrame:
    """The alert-to-reboot pattern laid out as PREFIX, A, G, R, SUFFIX rows with event and sequence counts."""
    _, tags = _device_alert_reboot(spark, root)
    c = F.col
    ranges = [("PREFIX", F.lit(0), c("a_from")), ("A", c("a_from"), c("a_to")), ("G", c("g_from"), c("g_to")),
              ("R", c("r_from"), c("r_to")), ("SUFFIX", c("r_to"), c("seq_len"))]
    rows = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("element"),
                              (hi - lo).alias("len")) for i, (name, lo, hi) in enumerate(ranges)])
    long = tags.where("matched").select(F.inline(rows))
    grid = tags.sparkSession.createDataFrame([(i + 1, r[0]) for i, r in enumerate(ranges)], "step int, element string")
    agg = long.groupBy("step", "element").agg(F.sum("len").cast("bigint").alias("events"),
                                              F.count_if(F.col("len") > 0).cast("bigint").alias("sequences"))
    return grid.join(agg, on=["step", "element"], how="left").select(
        F.col("step").cast("int"), "element", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("sequences", F.lit(0)).cast("bigint").alias("sequences"))


def match_split(spark: SparkSession, root: str) -> DataFrame:
    """Every user's sequence cut at each checkout-then-purchase occurrence into before, match and tail parts."""
    seqs = entity_sequences(spark, root, "user")
    parts = PT.split_parts(seqs, ["checkout", "purchase"])
    return parts.select("entity_id", "part_from", "part_to", "kind", "split_index", "split_count")


def match_if(spark: SparkSession, root: str) -> DataFrame:
    """Per user: the first add-to-cart followed by a purchase within thirty minutes."""
    seqs = entity_sequences(spark, root, "user")
    out = PT.first_with_condition(seqs, "add_to_cart", "purchase", 30 * 60 * 1000)
    return out.select("entity_id", "matched", "a_pos", "c_pos", "duration_ms")


def pattern_replace(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first run of searches collapsed into one 'search_burst' event."""
    seqs = entity_sequences(spark, root, "user")
    out = PT.collapse_first_run(seqs, "search", "search_burst")
    return out.select("entity_id", "pos", "name", "kafka_timestamp", "burst_len")


def pattern_combine(spark: SparkSession, root: str) -> DataFrame:
    """Users split at logouts; parts with a purchase combined back into one summary per user."""
    seqs = entity_sequences(spark, root, "user")
    out = PT.combine_parts_with(seqs, "logout", "purchase")
    return out.select("entity_id", "parts", "events", "names", "first_ts", "last_ts")


def reboot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Firmware and channel that each device kept through all its reboots, null where they changed.

    Histories are cut at reboots; of the parts with a reading the last one counts.
    """
    session.configure(spark)
    rows = latest_entity(read_table(spark, root, "entity_records").where("entity_type = 'device'"))
    settings = F.struct(P.json_text("kafka_value", "$.fw").alias("fw"), headers_get("headers", "x-fw-channel").alias("channel"))
    rows = rows.withColumn("settings", settings).drop("kafka_value", "headers")
    seqs = PT.Sequences.build(rows, ENTITY, ENTITY_ORDER, F.col("message_type"))
    events = PT.split_where(seqs, F.col("name") == "reboot").events
    reading = F.when(F.col("name") == "reading", F.col("pos"))
    parts = events.groupBy(*ENTITY, "part").agg(
        F.count_if(F.col("name") == "reboot").alias("reboots"), F.count_if(F.col("name") != "reboot").alias("events"),
        F.max(reading).isNotNull().alias("kept"), F.max_by("settings", reading).alias("settings"))
    kept = F.col("kept")
    profiles = parts.where(kept).groupBy(*ENTITY).agg(
        F.count("*").alias("parts"), F.sum("events").alias("events"), PT.agreed(F.col("settings.fw")).alias("fw"),
        PT.agreed(F.col("settings.channel")).alias("channel"))
    reboots = parts.groupBy(*ENTITY).agg(F.sum("reboots").alias("reboots"))
    return profiles.join(reboots, ENTITY).select("entity_id", "reboots", "parts", "events", "fw", "channel")


def topic_sequence_match(spark: SparkSession, root: str) -> DataFrame:
    """Each match-feed partition as one sequence: the first run of three or more score messages."""
    session.configure(spark)
    raw = read_table(spark, root, "topic_records").where(F.col("topic") == "match.feed")
    kept = latest_raw(raw.select("topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "recorded_at",
                                 "message_type"))
    seqs = PT.Sequences.build(kept, ["kafka_partition"], ["kafka_timestamp", "kafka_offset"],
                              F.coalesce(F.col("message_type"), F.lit("")))
    out = PT.consecutive_runs(seqs, "score", 3)
    return out.select("kafka_partition", "seq_len", "matched", "s_from", "s_to")


def clean_sequences(spark: SparkSession, root: str) -> DataFrame:
    """User sequences filtered by date range and names, then split into parts at home-page views."""
    kept = _kept(spark, root, "user", with_value=True)
    names = ["page_view", "search", "add_to_cart", "checkout", "purchase", "logout"]
    kept = kept.where((F.col("kafka_timestamp") >= F.lit("2026-02-05 00:00:00").cast("timestamp"))
                      & (F.col("kafka_timestamp") < F.lit("2026-02-25 00:00:00").cast("timestamp")))
    kept = kept.where(F.col("message_type").isin(names) & (F.col("message_type") != "logout"))
    seqs = PT.Sequences.build(kept, ENTITY, ENTITY_ORDER, F.col("message_type"))
    path = P.json_text("kafka_value", "$.page_view.path")
    split = (F.col("name") == "page_view") & F.coalesce(path.isin("/", "/home"), F.lit(False))
    e = seqs.events.withColumn("_split", split)
    e = running_count(e, ENTITY, "pos", F.col("_split"), "seq_part")
    e = previous_position(e, ENTITY, "pos", F.col("_split"), "_prev_split")
    start = F.when(F.col("_split"), F.col("pos")).otherwise(F.coalesce(F.col("_prev_split"), F.lit(0)))
    return e.select("entity_id", F.col("seq_part").cast("int"), (F.col("pos") - start).cast("int").alias("part_pos"),
                    "name", "kafka_timestamp", "kafka_offset")


def _user_tree(spark: SparkSession, root: str, only_with: str | None) -> DataFrame:
    seqs = entity_sequences(spark, root, "user", materialize=only_with is not None)
    paths = PT.first_names(seqs, 8)
    if only_with is not None:
        having = seqs.events.where(F.col("name") == only_with).select(*ENTITY).distinct()
        paths = paths.join(having, on=ENTITY, how="left_semi")
    return PT.prefix_tree(paths, 8)


def prefix_tree(spark: SparkSession, root: str) -> DataFrame:
    """Prefix tree of the first eight event names of every user."""
    return _user_tree(spark, root, None)


def prefix_tree_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Prefix tree of the first eight event names of users whose sequence contains a purchase."""
    return _user_tree(spark, root, "purchase")


FUNNEL = ["add_to_cart", "checkout", "purchase"]
FUNNEL_WINDOW_MS = 3_600_000


def _user_runs(spark: SparkSession, root: str):
    seqs = entity_sequences(spark, root, "user")
    runs = PT.step_runs(seqs, FUNNEL).withColumn("duration_ms", millis_between("t3", "t1"))
    counted = runs.where(F.col("p3").isNotNull() & at_most("t3", "t1", FUNNEL_WINDOW_MS))
    return seqs, runs, counted


def step_sequence_match(spark: SparkSession, root: str) -> DataFrame:
    """Every completed cart-to-checkout-to-purchase run per user within one hour, with anchor positions."""
    _, _, counted = _user_runs(spark, root)
    return counted.select("entity_id", F.col("p1").cast("int").alias("start_pos"),
                          F.col("p2").cast("int").alias("checkout_pos"), F.col("p3").cast("int").alias("purchase_pos"),
                          "duration_ms")


def step_reach_rates(spark: SparkSession, root: str) -> DataFrame:
    """Reach rate of each funnel step and the overall match rate."""
    seqs, runs, counted = _user_runs(spark, root)
    starts = runs.agg(F.count(F.lit(1))).scalar()
    done = counted.agg(F.count(F.lit(1))).scalar()
    events = seqs.events.agg(F.count(F.lit(1))).scalar()
    t = seqs.events.sparkSession.range(1).select(starts.alias("starts"), done.alias("done"), events.alias("events"))
    reach1 = F.col("starts") + F.col("done")
    rows = F.array(*[F.struct(F.lit(i).alias("step"), (reach1 if i == 1 else F.col("done")).alias("reach"))
                     for i in (1, 2, 3)])
    long = t.select("*", F.inline(rows))
    rate = F.when(reach1 == 0, F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.col("reach") / reach1))
    return long.select(F.col("step").cast("int"), F.col("reach").cast("bigint"), rate.alias("rate"),
                       F.when(F.col("events") > 0, F.col("done") / F.col("events")).otherwise(F.lit(0.0))
                       .alias("match_rate"))


def funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Runs and distinct users reaching each funnel step, completed or not, with no time limit."""
    _, runs, _ = _user_runs(spark, root)
    rows = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("name"),
                              F.col(f"p{i}").isNotNull().alias("reached")) for i, name in enumerate(FUNNEL, start=1)])
    long = runs.select("entity_id", F.inline(rows)).where("reached")
    agg = long.groupBy("step", "name").agg(F.count(F.lit(1)).alias("runs"),
                                           F.count_distinct("entity_id").alias("users"))
    grid = runs.sparkSession.createDataFrame([(i, n) for i, n in enumerate(FUNNEL, start=1)], "step int, name string")
    out = grid.join(agg, on=["step", "name"], how="left").select(
        F.col("step").cast("int"), "name", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))
    first = out.where(F.col("step") == 1).select("runs").scalar()
    return out.select(
        "step", "name", "runs", "users",
        F.when(first > 0, F.col("runs") / first).otherwise(F.lit(0.0)).alias("conversion"))


def step_match_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every message inside the spans of the first 25 counted funnel runs."""
    seqs, _, counted = _user_runs(spark, root)
    top = (counted.orderBy("t1", "entity_id", "p1").limit(25)
           .select(*ENTITY, "p1", "p2", "p3", "t1"))
    from pyspark.sql import Window

    top = top.withColumn("example", F.row_number().over(Window.orderBy("t1", "entity_id", "p1")).cast("int"))
    e = seqs.events.join(F.broadcast(top), on=ENTITY).where((F.col("pos") >= F.col("p1")) & (F.col("pos") <= F.col("p3")))
    anchor = (F.when(F.col("pos") == F.col("p1"), F.lit(1)).when(F.col("pos") == F.col("p2"), F.lit(2))
              .when(F.col("pos") == F.col("p3"), F.lit(3)))
    return e.select("example", "entity_id", "pos", "name", "kafka_timestamp", anchor.cast("int").alias("anchor"))


def gap_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Per device: 'outage' fragments from an alert to the next reboot within six hours."""
    seqs = entity_sequences(spark, root, "device")
    out = PT.anchored_fragments(seqs, "alert", "reboot", 6 * 3_600_000)
    return out.select("entity_id", "start_pos", "start_ts", "end_ts", "events", "duration_ms")


def _incident_metrics() -> dict[str, M.Metric]:
    alerts, gap, reboot = M.Tag("A"), M.Tag("G"), M.Tag("R")
    minutes = M.minutes_between(reboot.time(0), alerts.time(0))
    return {"incident_minutes": minutes, "minutes_per_event": minutes / gap.count(),
            "second_alert_level": alerts.number(1, "$.alert.level")}


def device_metric_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Incident metrics of every device, each with the cause if it could not be computed."""
    seqs, tags = _device_alert_reboot(spark, root, with_value=True)
    return M.evaluate(seqs, tags, _incident_metrics()).select("entity_id", "metric", "value", "cause")


# How the report names the causes.
CAUSES = {M.NO_DIVISOR: "division by zero", M.NO_EVENT: "bad index", M.NO_NUMBER: "type clash", M.NO_TAG: "unknown tag",
          M.NO_FUNCTION: "unknown function"}


def pattern_null_report(spark: SparkSession, root: str) -> DataFrame:
    """Expressions over the alert-to-reboot tags that could not be computed, with counts per cause.

    Evaluated on every matched device: the alert rate per gap event (division
    by zero on an empty gap), the third alert's level (bad index on short
    runs), the gap-to-reboot duration (bad index on an empty gap), a sum over
    alert codes (type clash where one is no number), and two expressions as
    users mistype them, with a tag and with a function that don't exist.  One
    row per (expression, cause) that occurred.
    """
    seqs, tags = _device_alert_reboot(spark, root, with_value=True)
    alerts, gap, reboot = M.Tag("A"), M.Tag("G"), M.Tag("R")
    found = M.evaluate(seqs, tags.where("matched"), {
        "len(A) / len(G)": alerts.count() / gap.count(),
        "A[2].level": alerts.text(2, "$.alert.level"),
        "duration(G, R)": M.minutes_between(reboot.time(0), gap.time(0)),
        "sum(A.code)": alerts.total("$.alert.code", every=True),
        "X.level": M.Tag("X").text(0, "$.alert.level"),
        "median(A.level)": M.call("median", alerts.text(0, "$.alert.level")),
    })
    names = F.create_map(*[F.lit(part) for cause in CAUSES.items() for part in cause])
    failed = found.where("cause is not null").select(F.col("metric").alias("expression"), names[F.col("cause")].alias("cause"))
    return failed.groupBy("expression", "cause").agg(F.count(F.lit(1)).alias("sequences"))


# Journeys that marketing follows; "+" is one or more, "{0,}" any number.
JOURNEYS = {
    "engaged": ["(page_view|search)+", "add_to_cart+", "*{0,}", "purchase"],
    "abandoned": ["add_to_cart{2,}", "(^checkout|purchase){0,}", "logout"],
    "repeat_search": ["search", "page_view{0,}", "search"],
    "quick": ["add_to_cart+", "*{0,}", "purchase"],
}
QUICK_MICROS = 30 * 60 * 1_000_000


def journey_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence of each journey in the full history of every user, for journey reports and alerts."""
    seqs = entity_sequences(spark, root, "user")
    patterns = {name: ElementPattern([element(spec) for spec in specs]) for name, specs in JOURNEYS.items()}
    found = occurrences(seqs, patterns, within={"quick": QUICK_MICROS})
    return found.select("pattern", "entity_id", "from_pos", "to_pos")


def search_to_cart(spark: SparkSession, root: str) -> DataFrame:
    """Per user: the first one or two searches followed, within three events that are not a
    logout, by an add-to-cart (tags S, G, C), for search-to-cart conversion journeys."""
    seqs = entity_sequences(spark, root, "user")
    pattern = ElementPattern([element("search{1,2}", "S"), element("(^logout){0,3}", "G"),
                              element("add_to_cart", "C")])
    out = match_first(seqs, pattern)
    return out.select("entity_id", "seq_len", "matched", "s_from", "s_to", "g_from", "g_to", "c_from", "c_to")
