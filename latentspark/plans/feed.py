"""XML source feed: parse envelopes, flatten to parent and child tables, export.

Each landed file holds one ``env:ContentEnvelope``.  ``from_xml`` reads it
with an explicit schema in which every repeated element is an array, so a
lone item or auditor still parses as a one-element list; leaf values are
read as text and typed afterwards, which keeps the exact text for the
delimited export.  Files that do not parse are quarantined with their path.

Tables
    envelopes  one row per parsed file (header fields, item count)
    items      one row per content item (raw action, source ids)
    parents    items that name an organization: the flattened source
    children   one row per auditor of a parent item
    export     parents as '|^|'-separated records in a fixed header order
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from latentspark.functions.timestamps import utc_date
from latentspark.operators.sequence import PART, partition_summaries, range_sorted
from latentspark.sources import tables

SEP = "|^|"
END = "|!|"

# Child elements of sr:Source other than sr:Auditors, in the export header order.
SOURCE_FIELDS = [
    "FilingDateTime", "SourceTypeCode", "DocumentId", "Dcn", "DocFormat", "StatementDate",
    "IsFilingDateTimeEstimated", "ContainsPreliminaryData", "CapitalChangeAdjustmentDate",
    "CumulativeAdjustmentFactor", "ContainsRestatement", "FilingDateTimeUTCOffset",
    "ThirdPartySourceCode", "ThirdPartySourcePriority", "SourceTypeId", "ThirdPartySourceCodeId",
]
BOOLEAN_FIELDS = {"IsFilingDateTimeEstimated", "ContainsPreliminaryData", "ContainsRestatement"}
LONG_FIELDS = {"FilingDateTimeUTCOffset", "ThirdPartySourcePriority", "SourceTypeId",
               "ThirdPartySourceCodeId"}
# Child elements of sr:Auditor, in output order.
AUDITOR_FIELDS = ["AuditorOpinionCode", "IsPlayingAuditorRole", "IsPlayingTaxAdvisorRole",
                  "AuditorEnumerationId", "AuditorOpinionId", "IsPlayingCSRAuditorRole"]
AUDITOR_BOOLEANS = {"IsPlayingAuditorRole", "IsPlayingTaxAdvisorRole", "IsPlayingCSRAuditorRole"}

# Data partition ids and their names; any other number is third-party private.
PARTITION_NAMES = {1: "SelfSourcedPublic", 2: "Japan", 3: "SelfSourcedPrivate"}
OTHER_PARTITION = "ThirdPartyPrivate"

# The delimited export header: the two source keys, the source elements and the action.
EXPORT_HEADER = SEP.join(
    ["Source.organizationId", "Source.sourceId"] + SOURCE_FIELDS + ["FFAction"]) + END
EXPORT_FIELDS = ["Source_organizationId", "Source_sourceId"] + SOURCE_FIELDS

PARENT_COLUMNS = (["file_path", "item_index", "Source_organizationId", "Source_sourceId"]
                  + SOURCE_FIELDS + ["DataPartition", "FFAction"])
STATE_FIELDS = [f for f in SOURCE_FIELDS if f not in ("DocumentId", "Dcn", "DocFormat")]


def _s(name):
    return T.StructField(name, T.StringType())


AUDITOR_TYPE = T.StructType([_s("_auditorId")] + [_s(f"sr:{f}") for f in AUDITOR_FIELDS])
SOURCE_TYPE = T.StructType(
    [_s("_sourceId"), _s("_organizationId")] + [_s(f"sr:{f}") for f in SOURCE_FIELDS]
    + [T.StructField("sr:Auditors", T.StructType(
        [T.StructField("sr:Auditor", T.ArrayType(AUDITOR_TYPE))]))])
ITEM_TYPE = T.StructType([
    _s("_action"),
    T.StructField("env:Data", T.StructType([_s("_xsi:type"), T.StructField("sr:Source", SOURCE_TYPE)])),
])
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("env:Header", T.StructType([
        T.StructField("env:Info", T.StructType([_s("env:Id"), _s("env:TimeStamp")])),
        _s("fun:OrgId"), _s("fun:DataPartitionId")])),
    T.StructField("env:Body", T.StructType([
        _s("_minVers"), _s("_majVers"), _s("_contentSet"),
        T.StructField("env:ContentItem", T.ArrayType(ITEM_TYPE))])),
    _s("_corrupt"),
])
# A document whose root element is the envelope (after an optional prolog).
MISSING_KEY = -(1 << 62)
ROOT_PATTERN = r"(?s)^\s*(<\?xml[^>]*\?>\s*)?(<!--.*?-->\s*)*<env:ContentEnvelope[\s/>]"
# Only comments may follow the root element.
END_PATTERN = r"(?s)(</env:ContentEnvelope\s*>|<env:ContentEnvelope[^<>]*/>)\s*(<!--((?!-->).)*-->\s*)*\z"
FEED_TIME_FORMAT = "yyyyMMdd'T'HH:mm:ssXXX"


def clean(c: Column) -> Column:
    """Text trimmed of surrounding white space; empty text is null."""
    trimmed = F.regexp_replace(c, r"^[\s ]+|[\s ]+$", "")
    return F.when(trimmed != "", trimmed)


def as_long(c: Column) -> Column:
    return clean(c).try_cast("long")


def as_bool(c: Column) -> Column:
    return clean(c).try_cast("boolean")


def partition_name(pid: Column) -> Column:
    expr = None
    for key, name in PARTITION_NAMES.items():
        expr = F.when(pid == key, name) if expr is None else expr.when(pid == key, name)
    return expr.when(pid.isNotNull(), OTHER_PARTITION)


def parent_action(action: Column) -> Column:
    """'I|!|' for exactly Insert or Overwrite, else 'D|!|' (null and other case included)."""
    return F.when(action.isin("Insert", "Overwrite"), F.lit("I" + END)).otherwise(F.lit("D" + END))


def child_action(action: Column) -> Column:
    """'I|!|' for exactly Insert, 'O|!|' for exactly Overwrite, else 'D|!|'."""
    return (F.when(action == "Insert", F.lit("I" + END))
            .when(action == "Overwrite", F.lit("O" + END)).otherwise(F.lit("D" + END)))


# ---------------------------------------------------------------------------
# Parsing
# ---------------------------------------------------------------------------

def parsed_rows(envelopes: DataFrame) -> DataFrame:
    # An action counts as written, so the reader must not trim; ``clean`` trims other values.
    doc = F.from_xml("xml", ENVELOPE_SCHEMA, {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false",
                                              "columnNameOfCorruptRecord": "_corrupt"})
    ok = (F.col("xml").rlike(ROOT_PATTERN) & F.col("xml").rlike(END_PATTERN)
          & F.col("e").isNotNull()
          & F.col("e._corrupt").isNull())
    return (envelopes.select("file_path", "received_at", "xml", doc.alias("e"))
            .withColumn("parsed", F.coalesce(ok, F.lit(False))))


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Parsed envelopes with their header fields and nested items (``items``)."""
    return envelope_fields(parsed_rows(envelopes).where("parsed")).drop("parsed")


def envelope_fields(p: DataFrame) -> DataFrame:
    """Header fields and items of parsed rows; those that failed have neither."""
    head, body = "e.`env:Header`", "e.`env:Body`"
    items = F.col(f"{body}.`env:ContentItem`")
    return p.select(
        "file_path", "received_at",
        clean(F.col(f"{head}.`env:Info`.`env:Id`")).alias("envelope_id"),
        F.try_to_timestamp(clean(F.col(f"{head}.`env:Info`.`env:TimeStamp`")),
                           F.lit(FEED_TIME_FORMAT)).alias("envelope_time"),
        as_long(F.col(f"{head}.`fun:OrgId`")).alias("org_id"),
        as_long(F.col(f"{head}.`fun:DataPartitionId`")).alias("data_partition_id"),
        clean(F.col(f"{body}._contentSet")).alias("content_set"),
        clean(F.col(f"{body}._majVers")).alias("major_version"),
        clean(F.col(f"{body}._minVers")).alias("minor_version"),
        F.coalesce(F.size(items), F.lit(0)).cast("int").alias("item_count"),
        F.coalesce(items, F.array().cast(T.ArrayType(ITEM_TYPE))).alias("items"),
        "xml", "parsed",
    )


ENVELOPE_COLUMNS = ["file_path", "received_at", "envelope_id", "envelope_time", "org_id",
                    "data_partition_id", "content_set", "major_version", "minor_version",
                    "item_count"]


def quarantined_files(envelopes: DataFrame) -> DataFrame:
    """Files that do not parse as an envelope, with their path."""
    return parsed_rows(envelopes).where(~F.col("parsed")).select("file_path", "received_at", "xml")


def items_of(parsed: DataFrame) -> DataFrame:
    """One row per content item, with the nested source kept as ``src``."""
    exploded = parsed.select(
        "file_path", "received_at", "envelope_id", "envelope_time", "data_partition_id",
        F.posexplode("items").alias("item_index", "item"))
    src = F.col("item.`env:Data`.`sr:Source`")
    auditors = src.getField("sr:Auditors").getField("sr:Auditor")
    return exploded.select(
        "file_path", F.col("item_index").cast("int"), "received_at", "envelope_id",
        "envelope_time", "data_partition_id",
        F.col("item._action").alias("action"),
        as_long(src.getField("_sourceId")).alias("source_id"),
        as_long(src.getField("_organizationId")).alias("organization_id"),
        F.coalesce(F.size(auditors), F.lit(0)).cast("int").alias("auditor_count"),
        src.alias("src"),
    )


def content_items_of(parsed: DataFrame) -> DataFrame:
    return items_of(parsed).select("file_path", "item_index", "data_partition_id", "action",
                                   "source_id", "organization_id", "auditor_count")


def _source_value(src: Column, field: str) -> Column:
    raw = src.getField(f"sr:{field}")
    if field in BOOLEAN_FIELDS:
        return as_bool(raw)
    if field in LONG_FIELDS:
        return as_long(raw)
    return clean(raw)


def parent_rows_of(items: DataFrame) -> DataFrame:
    """Parent items with typed columns, the raw export texts and ordering keys."""
    kept = items.where(F.col("organization_id").isNotNull())
    src = F.col("src")
    typed = [_source_value(src, f).alias(f) for f in SOURCE_FIELDS]
    raw_texts = [clean(src.getField("_organizationId")), clean(src.getField("_sourceId"))]
    for f in SOURCE_FIELDS:
        text = clean(src.getField(f"sr:{f}"))
        raw_texts.append(F.lower(text) if f in BOOLEAN_FIELDS else text)
    return kept.select(
        "file_path", "item_index", "received_at", "envelope_id", "envelope_time", "action",
        F.col("organization_id").alias("Source_organizationId"),
        F.col("source_id").alias("Source_sourceId"),
        *typed,
        partition_name(F.col("data_partition_id")).alias("DataPartition"),
        parent_action(F.col("action")).alias("FFAction"),
        F.array(*raw_texts).alias("export_values"),
        src.getField("sr:Auditors").getField("sr:Auditor").alias("auditors"),
    )


def source_parents_of(parents: DataFrame) -> DataFrame:
    return parents.select(*PARENT_COLUMNS)


def auditor_values(auditor: Column) -> list[Column]:
    """The typed id and fields of one auditor element."""
    cols = [as_long(auditor.getField("_auditorId")).alias("auditorId")]
    for f in AUDITOR_FIELDS:
        read = as_bool if f in AUDITOR_BOOLEANS else clean if f == "AuditorOpinionCode" else as_long
        cols.append(read(auditor.getField(f"sr:{f}")).alias(f))
    return cols


def auditor_children_of(parents: DataFrame) -> DataFrame:
    exploded = parents.select(
        "file_path", "item_index", "Source_organizationId", "Source_sourceId", "action",
        F.explode("auditors").alias("a"))
    return exploded.select(
        "file_path", "item_index",
        F.col("Source_organizationId").alias("organizationId"),
        F.col("Source_sourceId").alias("sourceId"),
        *auditor_values(F.col("a")),
        child_action(F.col("action")).alias("FFAction"),
    )


def export_records_of(parents: DataFrame) -> DataFrame:
    """Delimited records; rows with a value containing the separator are rejected.

    Returns the records with a ``rejected`` flag so one scan feeds both the
    export and the quarantine.
    """
    values = F.transform("export_values", lambda v: F.coalesce(v, F.lit("")))
    record = F.concat(F.array_join(values, SEP), F.lit(SEP), F.col("FFAction"))
    rejected = F.exists("export_values", lambda v: F.coalesce(v.contains(SEP), F.lit(False)))
    return parents.select("file_path", "item_index", "DataPartition",
                          record.alias("record"), rejected.alias("rejected"))


# ---------------------------------------------------------------------------
# Version history
# ---------------------------------------------------------------------------

ORDER_FIELDS = ["envelope_time", "file_path", "item_index"]


def _history_events(items: DataFrame, key: list[str]) -> DataFrame:
    """Items that open or close a version, with an ``opens`` flag.

    An insert opens a version when the previous item of its key is absent,
    a delete, or carries other values; a delete closes one when the
    previous item is an insert.  The previous item of a partition's first
    row comes from the last row of the nearest non-empty partition before.
    """
    rows = range_sorted(items.select(*key, *ORDER_FIELDS, "is_insert", "vals"),
                        key, ORDER_FIELDS)
    tails = partition_summaries(
        rows, lambda pdf: {"k0": int(pdf[key[0]].iloc[-1]), "k1": int(pdf[key[1]].iloc[-1]),
                           "ins": bool(pdf["is_insert"].iloc[-1]),
                           "vals": pdf["vals"].iloc[-1]},
        "k0 long, k1 long, ins boolean, vals string")
    carry, last = {}, None
    for part in sorted(tails):
        carry[part] = last
        last = tails[part]
    schema = (f"{key[0]} long, {key[1]} long, envelope_time long, file_path string, "
              "item_index int, opens boolean")

    def flag(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            prev = carry.get(int(pdf[PART].iloc[0]))
            same = (pdf[key[0]] == pdf[key[0]].shift()) & (pdf[key[1]] == pdf[key[1]].shift())
            prev_ins = pdf["is_insert"].shift().where(same)
            prev_vals = pdf["vals"].shift().where(same)
            if prev is not None and int(pdf[key[0]].iloc[0]) == prev["k0"] \
                    and int(pdf[key[1]].iloc[0]) == prev["k1"]:
                prev_ins.iloc[0], prev_vals.iloc[0] = prev["ins"], prev["vals"]
            has_prev = prev_ins.notna()
            prev_ins = prev_ins.eq(True)
            ins = pdf["is_insert"].astype(bool)
            opens = ins & (~has_prev | ~prev_ins | (prev_vals != pdf["vals"]))
            closes = ~ins & has_prev & prev_ins
            out = pdf[opens | closes]
            yield out.assign(opens=opens[opens | closes])[
                [*key, "envelope_time", "file_path", "item_index", "opens"]]

    return rows.mapInPandas(_carry_batches(flag), schema)


def _carry_batches(fn):
    """Run ``fn`` over a partition's batches as one frame, so shifts see every row.

    A partition holds one range of (key, order); its size is the table's
    size over the partition count, never a whole key.
    """
    def whole(batches):
        frames = [b for b in batches if len(b)]
        if frames:
            yield from fn([pd.concat(frames, ignore_index=True)])
    return whole


def _number_versions(events: DataFrame, key: list[str]) -> DataFrame:
    """valid_to (next event time of the key) and version_no (opens so far)."""
    rows = range_sorted(events, key, ORDER_FIELDS)

    def summarize(pdf):
        last_k = (int(pdf[key[0]].iloc[-1]), int(pdf[key[1]].iloc[-1]))
        on_last = (pdf[key[0]] == last_k[0]) & (pdf[key[1]] == last_k[1])
        return {"f0": int(pdf[key[0]].iloc[0]), "f1": int(pdf[key[1]].iloc[0]),
                "first_time": int(pdf["envelope_time"].iloc[0]),
                "l0": last_k[0], "l1": last_k[1],
                "last_opens": int(pdf["opens"][on_last].sum()),
                "all_last": bool(on_last.all())}

    parts = partition_summaries(
        rows, summarize, "f0 long, f1 long, first_time long, l0 long, l1 long, "
                         "last_opens long, all_last boolean")
    order = sorted(parts)
    before, after = {}, {}
    run_key, run_opens = None, 0
    for part in order:
        s = parts[part]
        before[part] = (run_key, run_opens)
        if s["all_last"] and run_key == (s["l0"], s["l1"]):
            run_opens += s["last_opens"]
        else:
            run_key, run_opens = (s["l0"], s["l1"]), s["last_opens"]
    for i, part in enumerate(order):
        nxt = parts[order[i + 1]] if i + 1 < len(order) else None
        after[part] = None if nxt is None else ((nxt["f0"], nxt["f1"]), nxt["first_time"])
    schema = (f"{key[0]} long, {key[1]} long, version_no int, valid_from long, "
              "valid_to long, file_path string, item_index int")

    def number(batches):
        for pdf in batches:
            part = int(pdf[PART].iloc[0])
            same_next = ((pdf[key[0]] == pdf[key[0]].shift(-1))
                         & (pdf[key[1]] == pdf[key[1]].shift(-1)))
            valid_to = pdf["envelope_time"].astype("Int64").shift(-1).where(same_next)
            nxt = after[part]
            if nxt is not None and (int(pdf[key[0]].iloc[-1]), int(pdf[key[1]].iloc[-1])) == nxt[0]:
                valid_to.iloc[-1] = nxt[1]
            group = (pdf[key[0]].astype(str) + ":" + pdf[key[1]].astype(str))
            version = pdf["opens"].astype(int).groupby(group).cumsum()
            run_key, run_opens = before[part]
            if run_key is not None:
                first = (pdf[key[0]] == run_key[0]) & (pdf[key[1]] == run_key[1])
                version = version + first.astype(int) * run_opens
            out = pdf.assign(version_no=version.astype("int32"), valid_to=valid_to,
                             valid_from=pdf["envelope_time"])[pdf["opens"].astype(bool)]
            yield out[[*key, "version_no", "valid_from", "valid_to", "file_path", "item_index"]]

    return rows.mapInPandas(_carry_batches(number), schema)


def source_history_of(parents: DataFrame) -> DataFrame:
    """Version history (SCD type 2) of every source key.

    Times pass through the scans as microseconds, so no time zone touches them.
    The open version of a key always holds the values of its latest item
    when that item is an insert, so an insert opens a version exactly when
    the previous item is absent, a delete, or carries other values; a
    delete closes a version when the previous item is an insert.  The scans
    run over range partitions of (key, order), so a source with a very
    large share of the items is split over several tasks.
    """
    key = ["Source_organizationId", "Source_sourceId"]
    items = (parents.where(F.col("envelope_time").isNotNull())
             .dropDuplicates(["file_path", "item_index"]))
    # The scans compare keys as integers; a missing id is a key of its own.
    flagged = items.select(
        *[F.coalesce(k, F.lit(MISSING_KEY)).alias(k) for k in key],
        F.unix_micros("envelope_time").alias("envelope_time"), "file_path", "item_index",
        (F.col("FFAction") == "I" + END).alias("is_insert"),
        F.to_json(F.struct(*STATE_FIELDS, "DataPartition")).alias("vals"))
    versions = _number_versions(_history_events(flagged, key), key)
    values = items.select("file_path", "item_index", *STATE_FIELDS, "DataPartition")
    return versions.join(values, ["file_path", "item_index"]).select(
        *[F.nullif(k, F.lit(MISSING_KEY)).alias(k) for k in key], "version_no",
        *[F.timestamp_micros(t).alias(t) for t in ("valid_from", "valid_to")], "file_path", "item_index",
        *STATE_FIELDS, "DataPartition")


# ---------------------------------------------------------------------------
# Delivery reports
# ---------------------------------------------------------------------------

def resent_envelopes_of(parsed: DataFrame) -> DataFrame:
    grouped = parsed.where(F.col("envelope_id").isNotNull()).groupBy("envelope_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by("file_path", F.struct("received_at", "file_path")).alias("first_file_path"),
        (F.min("xml") == F.max("xml")).alias("same_content"),
    )
    return grouped.where(F.col("deliveries") >= 2)


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """Each envelope id once: the earliest delivery (ties: smaller path).

    Envelopes without an id are all kept.
    """
    with_id = parsed.where(F.col("envelope_id").isNotNull())
    first = with_id.groupBy("envelope_id").agg(
        F.min_by("file_path", F.struct("received_at", "file_path")).alias("file_path"))
    kept = with_id.join(first, ["envelope_id", "file_path"], "left_semi")
    return kept.unionByName(parsed.where(F.col("envelope_id").isNull()))


def org_item_counts_of(parsed: DataFrame) -> DataFrame:
    kept = first_deliveries(parsed)
    parents = parent_rows_of(items_of(kept))
    per_item = parents.select(
        "Source_organizationId", "Source_sourceId", "FFAction", "envelope_time",
        F.coalesce(F.size("auditors"), F.lit(0)).alias("n_auditors"))
    return per_item.groupBy("Source_organizationId").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("FFAction") == "D" + END).alias("deletes"),
        F.countDistinct("Source_sourceId").alias("sources"),
        F.sum("n_auditors").cast("long").alias("auditors"),
        F.max("envelope_time").alias("last_envelope_time"),
    )


def arrival_quality_of(envelopes: DataFrame, late_hours: int = 24) -> DataFrame:
    all_files = envelopes.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("files"))
    parsed = parse_envelopes(envelopes)
    # The first delivery of each envelope id is a grouped minimum joined back,
    # so an id resent very many times is never sorted in one task.
    arrival = F.struct("received_at", "file_path")
    firsts = (parsed.where(F.col("envelope_id").isNotNull()).groupBy("envelope_id")
              .agg(F.min(arrival).alias("first_arrival")))
    parsed = parsed.join(firsts, "envelope_id", "left")
    dropped = F.size(F.filter("items", lambda i: F.coalesce(
        clean(i.getField("env:Data").getField("sr:Source").getField("_organizationId"))
        .try_cast("long").isNull(), F.lit(True))))
    per_file = parsed.select(
        "received_at", "item_count", dropped.alias("dropped"),
        (F.col("envelope_id").isNotNull() & (arrival != F.col("first_arrival")))
        .alias("resent"),
        (F.col("envelope_time").isNotNull()
         & (F.unix_micros("received_at") - F.unix_micros("envelope_time")
            > F.lit(late_hours * 3_600_000_000))).alias("late"))
    parsed_daily = per_file.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("parsed"),
        F.count_if("resent").alias("resent"),
        F.count_if("late").alias("late"),
        F.sum("item_count").cast("long").alias("items"),
        F.sum("dropped").cast("long").alias("dropped_items"))
    joined = all_files.join(parsed_daily, "day", "left")
    return joined.select(
        "day", "files", (F.col("files") - F.coalesce("parsed", F.lit(0))).alias("unparsable"),
        F.coalesce("resent", F.lit(0)).alias("resent"), F.coalesce("late", F.lit(0)).alias("late"),
        F.coalesce("items", F.lit(0)).alias("items"),
        F.coalesce("dropped_items", F.lit(0)).alias("dropped_items"))


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def _parents(spark, data_dir):
    return parent_rows_of(items_of(parse_envelopes(tables.feed_envelopes(spark, data_dir))))


def feed_envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_envelopes(tables.feed_envelopes(spark, data_dir)).select(*ENVELOPE_COLUMNS)


def feed_content_items(spark, data_dir):
    return content_items_of(parse_envelopes(tables.feed_envelopes(spark, data_dir)))


def feed_source_parents(spark, data_dir):
    return source_parents_of(_parents(spark, data_dir))


def feed_auditor_children(spark, data_dir):
    return auditor_children_of(_parents(spark, data_dir))


def feed_parent_export(spark, data_dir):
    return export_records_of(_parents(spark, data_dir)).where(~F.col("rejected")).drop("rejected")


def feed_resent_envelopes(spark, data_dir):
    return resent_envelopes_of(parse_envelopes(tables.feed_envelopes(spark, data_dir)))


def feed_org_item_counts(spark, data_dir):
    return org_item_counts_of(parse_envelopes(tables.feed_envelopes(spark, data_dir)))


def feed_arrival_quality(spark, data_dir):
    return arrival_quality_of(tables.feed_envelopes(spark, data_dir))


# ---------------------------------------------------------------------------
# The flatten job: write every output of a landing table and count it
# ---------------------------------------------------------------------------

FLATTEN_OUTPUTS = ["envelopes", "quarantined_files", "parents", "children",
                   "exported_records", "quarantined_records"]


def flatten_output_dir(spark: SparkSession, data_dir: str) -> str:
    """Stable output folder of a flatten run under the shared checkpoint root."""
    import hashlib

    from latentspark.session import checkpoint_root
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/latentspark/feed-flatten-{digest}"


def write_delimited(records: DataFrame, path: str) -> None:
    """Delimited parent files, one folder per data partition, each with the header.

    The header is the only column name, and quoting is off because records
    never contain the quote-free separator rejected by the export.  A record is
    one line: line breaks inside a value are written as a space.
    """
    line = F.regexp_replace("record", r"[\r\n]+", " ")
    (records.select("DataPartition", line.alias(EXPORT_HEADER))
     .write.mode("overwrite").partitionBy("DataPartition")
     .option("header", True).option("sep", "\u0001").option("quote", "\u0000")
     .option("escape", "\u0000").csv(path))


def flatten_feed(spark: SparkSession, envelopes: DataFrame, out_dir: str) -> DataFrame:
    """Parse, flatten and export a table of envelopes into ``out_dir``.

    Writes envelopes, quarantined files, parent and child tables, the
    delimited export and the rejected records; every output is replaced on
    rerun.  Returns (output, rows) per output, counted from what was written.
    """
    out = out_dir.rstrip("/")
    parsed = parse_envelopes(envelopes).persist()
    parents = parent_rows_of(items_of(parsed)).persist()
    exported = export_records_of(parents).persist()
    try:
        parsed.select(*ENVELOPE_COLUMNS).write.mode("overwrite").parquet(f"{out}/envelopes")
        quarantined_files(envelopes).write.mode("overwrite").parquet(f"{out}/quarantined_files")
        source_parents_of(parents).write.mode("overwrite").parquet(f"{out}/parents")
        auditor_children_of(parents).write.mode("overwrite").parquet(f"{out}/children")
        write_delimited(exported.where(~F.col("rejected")), f"{out}/exported_records")
        (exported.where(F.col("rejected")).drop("rejected")
         .write.mode("overwrite").parquet(f"{out}/quarantined_records"))
    finally:
        exported.unpersist()
        parents.unpersist()
        parsed.unpersist()
    counts = []
    for name in FLATTEN_OUTPUTS:
        if name == "exported_records":
            n = (spark.read.option("header", True).option("sep", "\u0001")
                 .option("quote", "\u0000").csv(f"{out}/{name}").count())
        else:
            n = spark.read.parquet(f"{out}/{name}").count()
        counts.append((name, n))
    return spark.createDataFrame(counts, "output string, rows long")


def feed_flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the envelope table of a data folder and report output counts."""
    return flatten_feed(spark, tables.feed_envelopes(spark, data_dir),
                        flatten_output_dir(spark, data_dir))
