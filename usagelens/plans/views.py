"""The eleven audit views.

Each view is a function ``usage_log DataFrame -> DataFrame`` and none reads another view.
A view filters the event types it needs (pushed into the Parquet scan), parses each
payload once, projects the few fields it reports and, for request views, joins the stages
of a request on RequestId.  Column names, order and types are the views' published
interface; ``register_views`` exposes them to SQL under their historic names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens import templates as T
from usagelens.functions import (
    bounded,
    denied_user,
    elapsed,
    guid,
    is_json_object,
    json_array,
    json_member_count,
    json_scalar,
    json_string,
    null_if_min_date,
    parse_payload,
    request_outcome,
    resolve_date_range,
    to_bool,
    to_int,
    urn_query_id,
    wall_clock,
)
from usagelens.operators.correlate import correlate_requests, count_related, events_of, view_columns
from usagelens.schema import HEAD_COLUMNS, TAIL_COLUMNS

_V = "_payload"
_CONTEXT = [*HEAD_COLUMNS, *TAIL_COLUMNS]


def _payload() -> Column:
    return F.col(_V)


def _with_payload(rows: DataFrame, *keep: str) -> DataFrame:
    """Keep ``keep`` columns and the parsed payload of each row."""
    return rows.select(*keep, parse_payload("Properties").alias(_V))


def _stage(log: DataFrame, template: str, ts_alias: str, **fields) -> DataFrame:
    """RequestId, the stage time and named payload fields of one stage event type.

    ``fields`` map output names to functions of the parsed payload.  Only these narrow
    columns travel through the join shuffle, never the payload text.
    """
    rows = _with_payload(events_of(log, template).where(F.col("RequestId").isNotNull()), "RequestId", "Timestamp")
    return rows.select(
        "RequestId",
        F.col("Timestamp").alias(ts_alias),
        *[fn(_payload()).alias(name) for name, fn in fields.items()],
    )


def _start(log: DataFrame, template: str) -> DataFrame:
    return events_of(log, template).select(*_CONTEXT)


def _timing(compile_ts: str = "_compile_ts") -> list[Column]:
    success, end = request_outcome(F.col("Error"), F.col("_fail_ts"), F.col("_done_ts"))
    return [
        success.alias("Success"),
        F.col("Timestamp").alias("QueryStartTime"),
        end.alias("QueryEndTime"),
        elapsed(F.col(compile_ts), end).alias("QueryExecutionTimeInSeconds"),
        F.col("Error"),
    ]


_TIMING = ["Success", "QueryStartTime", "QueryEndTime", "QueryExecutionTimeInSeconds", "Error"]


def _error(v: Column) -> Column:
    return json_scalar(v, "$.Error")


def count_query(log: DataFrame) -> DataFrame:
    """One row per cohort count request and combination of its stages.

    Start, compile (required), completion and failure (optional) are joined on RequestId.
    PatientCount is the completion's count as text; Success is false only when a failure
    carries error text; the duration runs from the compile event to the failure, else the
    completion, in units of 100 ms.
    """
    start = _start(log, T.COUNT_START)
    compiled = _stage(log, T.COUNT_COMPILE, "_compile_ts", SqlStatement=lambda v: json_scalar(v, "$.Sql"))
    done = _stage(log, T.COUNT_DONE, "_done_ts", PatientCount=lambda v: json_scalar(v, "$.Cohort.Count"))
    failed = _stage(log, T.COUNT_FAILED, "_fail_ts", Error=_error)
    joined = correlate_requests(start, [compiled], [done, failed])
    out = joined.select(*_CONTEXT, "SqlStatement", "PatientCount", *_timing())
    return out.select(*view_columns("SqlStatement", "PatientCount", *_TIMING))


def bounded_count_query(log: DataFrame, bound_hours: float = 6) -> DataFrame:
    """``count_query`` where a stage pairs with a start only within [start, start + bound].

    A start with no compile inside the bound gives no row; completions and failures
    outside it are treated as absent.  Used where stages stream in and a request may only
    wait a bounded time for them.
    """
    bound = F.expr(f"INTERVAL {int(bound_hours * 3600 * 1_000_000)} MICROSECONDS")
    start = _start(log, T.COUNT_START).where(F.col("RequestId").isNotNull()).withColumnRenamed("RequestId", "_rid")
    compiled = _stage(log, T.COUNT_COMPILE, "_compile_ts", SqlStatement=lambda v: json_scalar(v, "$.Sql"))
    done = _stage(log, T.COUNT_DONE, "_done_ts", PatientCount=lambda v: json_scalar(v, "$.Cohort.Count"))
    failed = _stage(log, T.COUNT_FAILED, "_fail_ts", Error=_error)

    def within(stage: DataFrame, ts: str, how: str, out: DataFrame) -> DataFrame:
        st = stage.withColumnRenamed("RequestId", "_srid")
        cond = (
            (F.col("_rid") == F.col("_srid"))
            & (F.col(ts) >= F.col("Timestamp"))
            & (F.col(ts) <= F.col("Timestamp") + bound)
        )
        return out.join(st, cond, how).drop("_srid")

    joined = within(compiled, "_compile_ts", "inner", start)
    joined = within(done, "_done_ts", "left", joined)
    joined = within(failed, "_fail_ts", "left", joined).withColumnRenamed("_rid", "RequestId")
    out = joined.select(*_CONTEXT, "SqlStatement", "PatientCount", *_timing())
    return out.select(*view_columns("SqlStatement", "PatientCount", *_TIMING))


def _date_filter(panel: Column, side: str) -> list[Column]:
    base = f"$.DateFilter.{side}"
    return [
        null_if_min_date(wall_clock(json_scalar(panel, f"{base}.Date"))).alias(f"DateFilter{side}"),
        json_scalar(panel, f"{base}.Increment").alias(f"DateFilter{side}Increment"),
        json_scalar(panel, f"{base}.DateIncrementType").alias(f"DateFilter{side}IncrementType"),
    ]


COUNT_QUERY_DETAIL_OWN = (
    "PanelIndex", "IncludePanel", "SubPanelIndex", "IncludeSubPanel", "MinimumCount",
    "PanelItemIndex", "ConceptId", "UniversalId", "NumericFilterType", "NumericFilterValue1",
    "NumericFilterValue2", "DateFilterStart", "DateFilterStartIncrement",
    "DateFilterStartIncrementType", "DateFilterEnd", "DateFilterEndIncrement",
    "DateFilterEndIncrementType", "JoinSequenceType", "JoinSequenceDateType",
    "JoinSequenceIncrement",
)


def count_query_detail(log: DataFrame) -> DataFrame:
    """One row per criterion (panel item) of every cohort count definition.

    Reads every count start row, whatever its RequestId or other stages, and walks
    $.DTO.Panels[*].SubPanels[*].PanelItems[*] with three explodes in one stage, with no
    shuffle.  Empty or missing arrays at any level yield nothing.  Index columns come from
    the payload, not from array positions.
    """
    starts = _with_payload(events_of(log, T.COUNT_START), *_CONTEXT)
    panels = starts.select(*_CONTEXT, F.explode(json_array(_payload(), "$.DTO.Panels")).alias("_panel"))
    panel = F.col("_panel")
    panels = panels.select(
        *_CONTEXT,
        to_int(json_scalar(panel, "$.Index")).alias("PanelIndex"),
        to_bool(json_scalar(panel, "$.IncludePanel")).alias("IncludePanel"),
        *_date_filter(panel, "Start"),
        *_date_filter(panel, "End"),
        F.explode(json_array(panel, "$.SubPanels")).alias("_sub"),
    )
    sub = F.col("_sub")
    subs = panels.select(
        "*",
        to_int(json_scalar(sub, "$.Index")).alias("SubPanelIndex"),
        to_bool(json_scalar(sub, "$.IncludeSubPanel")).alias("IncludeSubPanel"),
        to_int(json_scalar(sub, "$.MinimumCount")).alias("MinimumCount"),
        bounded(json_scalar(sub, "$.JoinSequence.SequenceType"), 20).alias("JoinSequenceType"),
        bounded(json_scalar(sub, "$.JoinSequence.DateIncrementType"), 20).alias("JoinSequenceDateType"),
        bounded(json_scalar(sub, "$.JoinSequence.Increment"), 20).alias("JoinSequenceIncrement"),
        F.explode(json_array(sub, "$.PanelItems")).alias("_item"),
    ).drop("_sub")
    item = F.col("_item")
    items = subs.select(
        "*",
        to_int(json_scalar(item, "$.Index")).alias("PanelItemIndex"),
        guid(json_scalar(item, "$.Resource.Id")).alias("ConceptId"),
        bounded(json_scalar(item, "$.Resource.UniversalId"), 100).alias("UniversalId"),
        bounded(json_scalar(item, "$.NumericFilter.FilterType"), 100).alias("NumericFilterType"),
        bounded(json_scalar(item, "$.NumericFilter.Filter[0]"), 100).alias("NumericFilterValue1"),
        bounded(json_scalar(item, "$.NumericFilter.Filter[1]"), 100).alias("NumericFilterValue2"),
    )
    return items.select(*view_columns(*COUNT_QUERY_DETAIL_OWN))


def _context_object(log: DataFrame, template: str) -> DataFrame:
    """Compile rows whose $.Context is a JSON object, with that object as the payload."""
    rows = _with_payload(events_of(log, template).where(F.col("RequestId").isNotNull()), "RequestId", "Timestamp")
    return rows.where(is_json_object(_payload(), "$.Context")).select(
        "RequestId", "Timestamp", F.try_variant_get(_payload(), "$.Context", "variant").alias(_V)
    )


DATASET_QUERY_OWN = (
    "DatasetId", "UniversalId", "Shape", "Name", "Category", "SqlStatement", "StartDateParam",
    "EndDateParam", "PatientCount", "RecordCount",
)


def dataset_query(log: DataFrame) -> DataFrame:
    """One row per dataset fetch and combination of its stages, with date range and counts.

    The compile stage counts only where $.Context is an object.  A lone date parameter is
    the end of the range.  Pairing, outcome and duration follow ``count_query``.
    """
    start = _start(log, T.DATASET_START)
    ctx = _payload()
    p1 = wall_clock(json_scalar(ctx, "$.Parameters[1].Value"))
    p2 = wall_clock(json_scalar(ctx, "$.Parameters[2].Value"))
    range_start, range_end = resolve_date_range(p1, p2)
    compiled = _context_object(log, T.DATASET_COMPILE).select(
        "RequestId",
        F.col("Timestamp").alias("_compile_ts"),
        guid(json_scalar(ctx, "$.DatasetId")).alias("DatasetId"),
        bounded(json_scalar(ctx, "$.DatasetQuery.UniversalId"), 100).alias("UniversalId"),
        bounded(json_scalar(ctx, "$.Shape"), 20).alias("Shape"),
        bounded(json_scalar(ctx, "$.DatasetQuery.Name"), 100).alias("Name"),
        bounded(json_scalar(ctx, "$.DatasetQuery.Category"), 100).alias("Category"),
        json_scalar(ctx, "$.CompiledQuery").alias("SqlStatement"),
        range_start.alias("StartDateParam"),
        range_end.alias("EndDateParam"),
    )
    done = _stage(
        log, T.DATASET_DONE, "_done_ts",
        PatientCount=lambda v: to_int(json_scalar(v, "$.Patients")),
        RecordCount=lambda v: to_int(json_scalar(v, "$.Records")),
    )
    failed = _stage(log, T.FETCH_FAILED, "_fail_ts", Error=_error)
    joined = correlate_requests(start, [compiled], [done, failed])
    out = joined.select(*_CONTEXT, *DATASET_QUERY_OWN, *_timing())
    return out.select(*view_columns(*DATASET_QUERY_OWN, *_TIMING))


def demographics_query(log: DataFrame) -> DataFrame:
    """One row per demographics fetch and combination of its stages, with counts and timing."""
    start = _start(log, T.DEMOGRAPHICS_START)
    compiled = _context_object(log, T.DEMOGRAPHICS_COMPILE).select(
        "RequestId",
        F.col("Timestamp").alias("_compile_ts"),
        bounded(json_scalar(_payload(), "$.Shape"), 20).alias("Shape"),
    )
    done = _stage(
        log, T.DEMOGRAPHICS_DONE, "_done_ts",
        ExportedCount=lambda v: to_int(json_scalar(v, "$.Exported")),
        TotalAggregatedCount=lambda v: to_int(json_scalar(v, "$.Total")),
    )
    failed = _stage(log, T.FETCH_FAILED, "_fail_ts", Error=_error)
    joined = correlate_requests(start, [compiled], [done, failed])
    own = ("Shape", "ExportedCount", "TotalAggregatedCount")
    out = joined.select(*_CONTEXT, *own, *_timing())
    return out.select(*view_columns(*own, *_TIMING))


def concept_children(log: DataFrame) -> DataFrame:
    """One row per expansion of a concept-tree node; Concept is the parent's GUID."""
    rows = _with_payload(events_of(log, T.CONCEPT_CHILDREN), *_CONTEXT)
    return rows.select(*_CONTEXT, guid(json_scalar(_payload(), "$.Parent")).alias("Concept")).select(
        *view_columns("Concept")
    )


def concept_search(log: DataFrame) -> DataFrame:
    """One row per concept search, with the number of hints returned for its request.

    HintsFound adds up the elements (nulls included) of every hints event of the request;
    the hints are summed per RequestId before the join, so the join sees one row per key.
    """
    searches = _with_payload(events_of(log, T.SEARCH), *_CONTEXT).select(
        *_CONTEXT, bounded(json_string(_payload(), "$.Terms"), 100).alias("SearchTerm")
    )
    hints = _with_payload(events_of(log, T.HINTS_FOUND), "RequestId").select(
        "RequestId", json_member_count(_payload(), "$.Hints").alias("_hints")
    )
    return count_related(searches, hints, "_hints", "HintsFound").select(
        *view_columns("SearchTerm", "HintsFound")
    )


def login(log: DataFrame) -> DataFrame:
    """One row per access token issued with an attestation object; the token is not output."""
    rows = _with_payload(events_of(log, T.TOKEN_ISSUED), *_CONTEXT)
    rows = rows.where(is_json_object(_payload(), "$.Attestation"))
    att = F.try_variant_get(_payload(), "$.Attestation", "variant")
    own = ("SessionType", "IsIdentified", "DocExpirationDate", "DocInstitution", "DocTitle")
    return rows.select(
        *_CONTEXT,
        bounded(json_scalar(att, "$.SessionType"), 20).alias("SessionType"),
        to_bool(json_scalar(att, "$.IsIdentified")).alias("IsIdentified"),
        null_if_min_date(wall_clock(json_scalar(att, "$.Documentation.ExpirationDate"))).alias(
            "DocExpirationDate"
        ),
        bounded(json_scalar(att, "$.Documentation.Institution"), 100).alias("DocInstitution"),
        bounded(json_scalar(att, "$.Documentation.Title"), 100).alias("DocTitle"),
    ).select(*view_columns(*own))


def unauthorized_login(log: DataFrame) -> DataFrame:
    """One row per refused login; User is the account named in the error text."""
    rows = _with_payload(events_of(log, T.NOT_AUTHORIZED), *[c for c in _CONTEXT if c != "User"])
    return rows.withColumn("User", denied_user(json_scalar(_payload(), "$.Error"))).select(*view_columns())


QUERY_SAVE_OWN = ("QueryId", "UniversalId", "Name", "Category", "Version", "Success", "Error")


def query_save(log: DataFrame) -> DataFrame:
    """One row per attempt to save a query and combination of its save and failure events."""
    start = _start(log, T.SAVE_START)
    saved = _stage(
        log, T.SAVE, "_save_ts",
        QueryId=lambda v: guid(json_scalar(v, "$.Query")),
        Version=lambda v: to_int(json_scalar(v, "$.Payload.Ver")),
        UniversalId=lambda v: bounded(json_scalar(v, "$.Payload.UniversalId.Value"), 100),
        Name=lambda v: bounded(json_scalar(v, "$.Payload.Name"), 100),
        Category=lambda v: bounded(json_scalar(v, "$.Payload.Category"), 100),
    )
    failed = _stage(log, T.SAVE_FAILED, "_fail_ts", Error=_error)
    joined = correlate_requests(start, [saved], [failed])
    return joined.withColumn("Success", F.col("Error").isNull()).select(*view_columns(*QUERY_SAVE_OWN))


def query_delete(log: DataFrame) -> DataFrame:
    """One row per request to delete a saved query: its URN, the id inside it and Force."""
    rows = _with_payload(events_of(log, T.DELETE), *_CONTEXT)
    urn = bounded(json_scalar(_payload(), "$.Query"), 100)
    return rows.select(
        *_CONTEXT,
        urn.alias("UniversalId"),
        urn_query_id(urn).alias("QueryId"),
        to_bool(json_scalar(_payload(), "$.Force")).alias("Force"),
    ).select(*view_columns("UniversalId", "QueryId", "Force"))


def export_redcap(log: DataFrame) -> DataFrame:
    """One row per export project created; context columns only."""
    return events_of(log, T.EXPORT_REDCAP).select(*view_columns())


# SQL name of every view, in publication order, and the function that computes it.
VIEWS = {
    "v_CountQuery": count_query,
    "v_CountQueryDetail": count_query_detail,
    "v_DatasetQuery": dataset_query,
    "v_DemographicsDatasetQuery": demographics_query,
    "v_ConceptChildren": concept_children,
    "v_ConceptSearch": concept_search,
    "v_Login": login,
    "v_UnauthorizedLogin": unauthorized_login,
    "v_QuerySave": query_save,
    "v_QueryDelete": query_delete,
    "v_ExportREDCap": export_redcap,
}
USAGE_LOG_VIEW = "UsageLog"
#: How many patients or hints a view reports, where it does.
AMOUNTS = {
    "v_CountQuery": "PatientCount",
    "v_DatasetQuery": "PatientCount",
    "v_DemographicsDatasetQuery": "ExportedCount",
    "v_ConceptSearch": "HintsFound",
}


def view_outcomes(log: DataFrame) -> DataFrame:
    """Every row of the eleven views in one shape: when, who, which request, and its outcome.

    Success, duration and amount are NULL where a view has none, or the amount is no number.
    """
    parts = []
    for name, view in VIEWS.items():
        rows = view(log)
        own = lambda column, kind, rows=rows: (F.col(column) if column in rows.columns else F.lit(None)).try_cast(kind)
        parts.append(
            rows.select(
                F.lit(name).alias("view_name"),
                "Timestamp",
                "User",
                "RequestId",
                own("Success", "boolean").alias("Success"),
                own("QueryExecutionTimeInSeconds", "decimal(18,1)").alias("duration"),
                own(AMOUNTS.get(name), "bigint").alias("amount"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def register_views(log: DataFrame) -> list[str]:
    """Register the usage table and the eleven views as temporary views for SQL.

    Each view is computed from the usage table directly, so none depends on another.
    Returns the registered names.
    """
    log.createOrReplaceTempView(USAGE_LOG_VIEW)
    for name, view in VIEWS.items():
        view(log).createOrReplaceTempView(name)
    return [USAGE_LOG_VIEW, *VIEWS]
