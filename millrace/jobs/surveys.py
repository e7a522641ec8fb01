"""Survey jobs: definitions, responses and answer counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.documents import Json
from millrace.functions.text import snake_case
from millrace.functions.values import bind, non_empty_list, struct_of
from millrace.operators.changes import latest_per_key
from millrace.operators.ordered import OrderedRows
from millrace.plans.loads import load_incremental, load_records
from millrace.sinks.rules import Upsert
from millrace.sinks.store import Store, Transaction
from millrace.sources.pages import (
    RECORD_ARRIVAL_COLUMNS,
    PAGE_ARRIVAL_COLUMNS,
    read_feed,
    parse_readable_pages,
    project_records,
    unwrap_records,
)
from millrace.workspace import materialize

# Response metadata keys that an export may include alongside the answers.
METADATA_KEYS = ("responseId", "recordedDate", "progress", "finished", "_recordId")
DEFINITION_UPSERT = Upsert(["survey_id"], PAGE_ARRIVAL_COLUMNS)


def survey_response_load(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append exported responses, with their metadata as columns and their answers as an array."""
    store = Store.of_job(spark, warehouse, "survey_response_load")
    pages = read_feed(spark, source_dir, "survey_responses")
    return load_records(store, pages, exported_responses, "responses").drop(
        "fetched_at"
    )


def exported_responses(pages: DataFrame) -> DataFrame:
    """Parse responses, treating every non-metadata entry in ``values`` as an answer."""

    def parse_answer(entry: Column) -> Column:
        value = Json(entry["value"])
        return struct_of(
            question=snake_case(entry["key"]),
            choice_id=value["choiceId"].text(),
            choice_text=value["choiceText"].text(),
            text_entry=_unwrap_text_entry(value).text(),
        )

    response = Json("record")
    questions = F.map_filter(
        response["values"].members(), lambda key, _: ~key.isin(*METADATA_KEYS)
    )
    answers = F.sort_array(F.transform(F.map_entries(questions), parse_answer))
    columns = {
        "survey_id": F.col("resource"),
        "response_id": _response_id(response),
        "recorded_date": _metadata(response, "recordedDate").timestamp(),
        "progress": _metadata(response, "progress").long(),
        "finished": _metadata(response, "finished").flag(),
        "answers": bind(answers, non_empty_list),
    }
    return project_records(unwrap_records(pages, "responses"), columns)


def survey_answer_rollups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the answer count and percentage per choice, using each response's latest export."""
    response = Json("record")
    question_keys = ["survey_id", "question_id"]
    choices = F.transform_values(
        response["values"].members(), lambda _, value: Json(value)["choiceId"].text()
    )
    responses = unwrap_records(
        read_feed(spark, source_dir, "survey_responses"), "responses"
    ).select(
        F.col("resource").alias("survey_id"),
        _response_id(response).alias("response_id"),
        F.map_filter(choices, lambda _, choice: choice.isNotNull()).alias("choices"),
        *RECORD_ARRIVAL_COLUMNS,
    )
    counts = materialize(
        latest_per_key(
            responses.dropna(subset="response_id"),
            ["survey_id", "response_id"],
            RECORD_ARRIVAL_COLUMNS,
        )
        .select("survey_id", F.explode("choices").alias("question_id", "choice_id"))
        .groupBy(*question_keys, "choice_id")
        .agg(F.count("*").alias("answer_count"))
    )
    answer_count = F.col("answer_count")
    totals = OrderedRows.of(counts, question_keys, ["choice_id"]).with_running_total(
        "so_far", answer_count, total="answers"
    )
    percentage = 100.0 * answer_count / F.col("answers")
    return totals.rows.select(*counts.columns, percentage.alias("percentage"))


def survey_question_snapshot(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Replace the stored pages and questions of each survey whose definition was fetched.

    Both tables store one row per survey, so a new definition does not affect other surveys.
    """
    store = Store.of_job(spark, warehouse, "survey_question_snapshot")
    page_metadata = F.transform("pages", lambda page: page.dropFields("questions"))

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        surveys = transaction.cached(fetched_definitions(batch))
        transaction.merge(
            "pages", surveys.withColumn("pages", page_metadata), DEFINITION_UPSERT
        )
        transaction.merge("questions", surveys, DEFINITION_UPSERT)

    load_incremental(store, read_feed(spark, source_dir, "survey_details"), write_batch)
    return listed_questions(store.read("questions"))


def fetched_definitions(pages: DataFrame) -> DataFrame:
    """Parse each readable feed page into a survey with its nested ``pages`` and questions."""
    definition = Json("document")
    return parse_readable_pages(pages, "pages").select(
        F.col("resource").alias("survey_id"),
        *PAGE_ARRIVAL_COLUMNS,
        definition["title"].text().alias("survey_title"),
        definition["pages"].each(_page).alias("pages"),
    )


def listed_questions(surveys: DataFrame) -> DataFrame:
    """Explode surveys into one row per question, with its page and question positions."""
    pages = surveys.select("survey_id", F.posexplode("pages").alias("page_no", "page"))
    questions = pages.select(
        "*", F.posexplode("page.questions").alias("question_no", "question")
    )
    position_columns = ["survey_id", "page_no", "question_no", "page.survey_page_id"]
    return questions.select(*position_columns, "question.*")


def _page(page: Json) -> Column:
    return struct_of(
        survey_page_id=page["id"].text(),
        questions=page["questions"].each(_parse_question),
    )


def _parse_question(question: Json) -> Column:
    return struct_of(
        question_id=question["id"].text(),
        family=question["family"].text(),
        heading=question["headings"][0]["heading"].text(),
        required=question["required"].texts(type="type"),
        choices=question["answers"]["choices"].each(
            lambda choice: choice["text"].text()
        ),
    )


def _unwrap_text_entry(value: Json) -> Json:
    """Return the ``textEntry`` field if present, otherwise the value itself."""
    return value["textEntry"].overriding(value)


def _metadata(response: Json, key: str) -> Json:
    return response[key].or_else(_unwrap_text_entry(response["values"][key]))


def _response_id(response: Json) -> Column:
    record_id = _unwrap_text_entry(response["values"]["_recordId"])
    return F.coalesce(_metadata(response, "responseId").text(), record_id.text())
