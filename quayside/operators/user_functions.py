"""A caller's own Python functions on message texts, run in Arrow batches.

A function that raises on one message doesn't stop the job: that message becomes an error record, as if
it had not parsed.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import json_text as jt
from quayside.operators import enrich as en

ENRICHED, FAILED, NOT_OBJECT = "enriched", "function_failed", "not_object"


def text_step(change: Callable[[str], str], keep: Callable[[str], bool]) -> Callable[[DataFrame], DataFrame]:
    """A step for enriched outputs: ``change`` gives the text to send, ``keep`` whether to send it.

    Only enriched messages pass through the functions. ``status`` becomes what happened: enriched,
    function_failed or not_object. Messages that ``keep`` rejects are left out.
    """

    def run(messages: pd.Series) -> pd.DataFrame:
        rows = []
        for message in messages:
            row = (None, True, None)
            if message is not None:
                try:
                    text = change(message)
                    if not isinstance(text, str):
                        raise TypeError(f"expected a text, got {type(text).__name__}")
                    row = (text, bool(keep(text)), None)
                except Exception as error:  # whatever the caller's code raises concerns this message alone
                    row = (None, True, f"{type(error).__name__}: {error}")
            rows.append(row)
        return pd.DataFrame(rows, columns=["text", "kept", "failure"])

    def step(outputs: DataFrame) -> DataFrame:
        # Declared non-deterministic, so that each message passes through the functions once.
        called = F.pandas_udf(run, "text string, kept boolean, failure string").asNondeterministic()
        is_object, failure = F.col("status") == jt.STATUS_OBJECT, F.col("_called.failure")
        done = outputs.withColumn("_called", called(F.when(is_object, F.col("message")))).where("_called.kept")
        return done.withColumns(
            {
                "message": F.when(failure.isNotNull(), en.error_record(failure))
                .when(is_object, F.col("_called.text"))
                .otherwise(F.col("message")),
                "status": F.when(failure.isNotNull(), FAILED).when(is_object, ENRICHED).otherwise(NOT_OBJECT),
            }
        ).drop("_called")

    return step


def with_user_tag(text: str) -> str:
    """The message with ``custom_field`` set to ``custom_value-`` and its user; a message without a user's name is an error."""
    message = json.loads(text)
    if not isinstance(message.get("user_id"), str):
        raise ValueError("user_id is not a text")
    return json.dumps(message | {"custom_field": f"custom_value-{message['user_id']}"})


def lacks_error(text: str) -> bool:
    """The service's textual error filter as a plain function."""
    return '"error"' not in text
