"""Wording the summary: by a hosted language model if one is set up, else in fixed sentences."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, struct, to_json

from tillsight.functions.labels import word_count
from tillsight.operators.narrative import narrative_text, withhold_distorted_metrics
from tillsight.settings import NarratorSettings
from tillsight.sources import language_model

log = logging.getLogger(__name__)

TextGenerator = Callable[[NarratorSettings, str, str], str]

FIXED_TEXT = "fixed-text"

PROMPT_TEMPLATE = """\
Summarise a retailer's latest trading period for {audience}. Be {tone}, and write one paragraph of
at most {max_words} words.

The next message is a JSON object with every fact you may use. Quote its figures; derive no new
ones, and give neither causes nor forecasts. Write money in whole units after its currency code.

Open with net revenue and its change. If order_concentration is flagged, say how large that order
was and whether it was likely cancelled. Keep silent on whatever is listed under withheld. End on
customer risk, where revenue_at_risk_ttm is money that the flagged customers have already spent.
"""


def generate_narrative(
    report: DataFrame,
    settings: NarratorSettings = NarratorSettings(),
    text_generator: TextGenerator = language_model.complete,
) -> DataFrame:
    """Return one row with the ``narrative``, its ``origin`` and a ``note`` explaining any fallback.

    Text generation must not fail a scheduled job, so any LLM error, empty response or response over
    the word limit falls back to the template. Customer IDs are never sent to the LLM.
    """
    masked_report = withhold_distorted_metrics(report)
    text = narrative_text()
    origin = FIXED_TEXT
    note = "No language model is set up."
    if settings.endpoint:
        anonymized_report = masked_report.withColumns(
            {
                "customer_risk": col("customer_risk").dropFields("top_at_risk"),
                "order_concentration": col("order_concentration").dropFields(
                    "customer_id"
                ),
            }
        )
        metrics_json = anonymized_report.select(to_json(struct("*"))).first()[0]
        try:
            text, origin, note = (
                lit(_generate_text(metrics_json, settings, text_generator)),
                settings.model,
                None,
            )
        except Exception as error:
            note = f"The language model gave no usable text ({type(error).__name__})."
            log.warning(note)
    return masked_report.select(
        current_timestamp().alias("generated_at"),
        text.alias("narrative"),
        lit(origin).cast("string").alias("origin"),
        lit(note).cast("string").alias("note"),
    ).withColumn("word_count", word_count(col("narrative")))


def _generate_text(
    metrics_json: str, settings: NarratorSettings, text_generator: TextGenerator
) -> str:
    prompt = PROMPT_TEMPLATE.format(
        audience=settings.audience, tone=settings.tone, max_words=settings.max_words
    )
    text = text_generator(settings, prompt, metrics_json).strip()
    if not 0 < len(text.split()) <= settings.max_words:
        raise ValueError(f"The answer has {len(text.split())} words.")
    return text
