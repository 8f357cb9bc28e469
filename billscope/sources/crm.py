"""CRM API responses landed as raw JSON bodies.

A response body is ``{"success", "data": [org, ...], "additional_data"}``;
refused calls carry ``success: false`` and ``data: null``.  Bodies are parsed
on the executors with ``from_json`` against an explicit schema, so a body that
does not parse becomes a null struct instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from billscope import schemas


def parse_crm_responses(responses: DataFrame) -> DataFrame:
    """Add ``parsed`` (the body as a struct, null when unparsable) and the
    flags ``accepted`` (HTTP 200 and ``success`` true) and ``parse_failed``."""
    parsed = F.from_json("body", schemas.CRM_BODY, {"mode": "PERMISSIVE"})
    out = responses.withColumn("parsed", parsed)
    return out.withColumns({
        "accepted": (F.col("status_code") == 200)
        & F.coalesce(F.col("parsed.success"), F.lit(False)),
        "parse_failed": F.col("parsed").isNull()
        | (F.col("parsed.success").isNull() & F.col("parsed.data").isNull()),
    })


def crm_organisations(responses: DataFrame) -> DataFrame:
    """One row per organisation copy of every accepted response.

    Keeps ``response_id``, ``run_at`` and ``fetched_at`` of the call, then the
    organisation's fields.  ``explode`` (not ``explode_outer``) drops accepted
    bodies whose ``data`` is null or empty.  The body is parsed inside the
    first ``explode``, where no filter can repeat the parsing.
    """
    call = ["response_id", "run_at", "fetched_at"]
    body = F.from_json("body", schemas.CRM_BODY, {"mode": "PERMISSIVE"})
    accepted = F.filter(F.array(body), lambda b: b["success"])
    return responses.where(F.col("status_code") == 200).select(*call, F.explode(accepted).alias("page")) \
        .select(*call, F.explode("page.data").alias("org")).select(*call, "org.*")
