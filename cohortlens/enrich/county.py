"""Asking a text generator for each school's county, and reading its replies.

Prompts are built once per distinct school name (a ``distinct`` before any costly
call). Generation runs inside Spark tasks with ``mapInPandas``: each task builds one
generator from the caller's factory and feeds it batches of prompts, so the model is
loaded once per task and the batch size bounds memory. Replies of the form
``name:county`` are parsed with native string functions.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import strip_ws
from cohortlens.model.shipping import ship_by_value

# Wording of the request; {region} is the region and {name} the school name.
SYSTEM_TEMPLATE = (
    "You are an AI assistant that takes a school in {region} and finds out which county in {region} "
    "does the school reside in. Only give me the answer like so Schoolname:County"
)
USER_TEMPLATE = "{name} belongs to what county in {region}?"

MESSAGES = T.ArrayType(
    T.StructType([T.StructField("role", T.StringType()), T.StructField("content", T.StringType())])
)


def county_prompts(assessments: DataFrame, region: str = "the state", name_col: str = "name") -> DataFrame:
    """One chat request (system and user message) per distinct non-null name, exact text."""
    names = assessments.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    system = SYSTEM_TEMPLATE.format(region=region)
    user = F.concat(F.col("name"), F.lit(USER_TEMPLATE.replace("{name}", "").format(region=region)))
    messages = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(system).alias("content")),
        F.struct(F.lit("user").alias("role"), user.alias("content")),
    )
    return names.select("name", messages.cast(MESSAGES).alias("messages"))


Generator = Callable[[list, int], list]


def generate_answers(
    prompts: DataFrame,
    make_generator: Callable[[], Generator],
    batch_size: int = 64,
    max_new_tokens: int = 75,
    tasks: int | None = None,
) -> DataFrame:
    """Run a generator over the requests in batches; keep only the newly generated text.

    ``tasks`` spreads the requests over that many tasks, each with its own generator. Without
    it they stay partitioned as they are, which for few requests can mean a single task.

    ``make_generator()`` is called once per task and returns ``gen(messages_batch,
    max_new_tokens) -> list[str]``. A reply that echoes the request's last message is cut
    after it. Output: name, answer, the batch number within the task and its size.
    """
    schema = T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("answer", T.StringType()),
            T.StructField("batch_no", T.IntegerType()),
            T.StructField("batch_size", T.IntegerType()),
        ]
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gen = make_generator()
        pending: list = []
        batch_no = 0

        def flush(items):
            nonlocal batch_no
            msgs = [[{"role": m["role"], "content": m["content"]} for m in it[1]] for it in items]
            outs = gen(msgs, max_new_tokens)
            answers = [new_text(o, m[-1]["content"]) for o, m in zip(outs, msgs)]
            frame = pd.DataFrame(
                {
                    "name": [it[0] for it in items],
                    "answer": answers,
                    "batch_no": batch_no,
                    "batch_size": len(items),
                }
            )
            batch_no += 1
            return frame

        for pdf in frames:
            pending.extend(zip(pdf["name"], pdf["messages"]))
            while len(pending) >= batch_size:
                yield flush(pending[:batch_size])
                pending = pending[batch_size:]
        if pending:
            yield flush(pending)

    ship_by_value(sys.modules[__name__])
    return (prompts.repartition(tasks, "name") if tasks else prompts).mapInPandas(run, schema)


def new_text(output: str | None, prompt: str) -> str | None:
    """A generator's output without white space around it and without the prompt, if it starts
    by repeating that. A later mention of the prompt is part of the answer."""
    if output is None:
        return None
    return output.strip().removeprefix(prompt.strip()).strip()


def apply_county_answers(replies: DataFrame) -> DataFrame:
    """Parse each reply's first line as ``name:county``; unparsed replies give nulls."""
    first = F.split(F.col("reply"), "\n", 2).getItem(0)
    has_colon = F.instr(first, ":") > 0
    before = strip_ws(F.substring_index(first, ":", 1))
    after = strip_ws(first.substr(F.instr(first, ":") + 1, F.length(first)))
    county = F.when(has_colon & (after != ""), after)
    return replies.select(
        "request_id",
        "school_name",
        F.when(has_colon, before).alias("reply_name"),
        county.alias("county"),
        county.isNotNull().alias("parsed"),
    )


def write_answer_lines(parsed: DataFrame, path: str, name_col: str = "school_name", mode: str = "error") -> None:
    """One text line ``name:county`` per parsed reply; an existing ``path`` is an error
    unless ``mode`` says otherwise."""
    parsed.where("parsed").select(F.concat_ws(":", name_col, "county").alias("value")).write.mode(mode).text(path)


# Specification SQL (DuckDB dialect) of the request table and the reply parser.
COUNTY_PROMPTS_SQL = (
    "SELECT name, [{'role': 'system', 'content': '"
    + SYSTEM_TEMPLATE.format(region="the state")
    + "'}, {'role': 'user', 'content': name || ' belongs to what county in the state?'}] AS messages "
    "FROM (SELECT DISTINCT name FROM assessments WHERE name IS NOT NULL)"
)

APPLY_COUNTY_ANSWERS_SQL = (
    "WITH f AS (SELECT request_id, school_name, split_part(reply, chr(10), 1) AS line, reply FROM county_replies), "
    "p AS (SELECT request_id, school_name, CASE WHEN reply IS NOT NULL AND strpos(line, ':') > 0 THEN "
    "regexp_replace(substr(line, 1, strpos(line, ':') - 1), '^\\s+|\\s+$', '', 'g') END AS reply_name, "
    "CASE WHEN reply IS NOT NULL AND strpos(line, ':') > 0 THEN "
    "NULLIF(regexp_replace(substr(line, strpos(line, ':') + 1), '^\\s+|\\s+$', '', 'g'), '') END AS county FROM f) "
    "SELECT request_id, school_name, reply_name, county, county IS NOT NULL AS parsed FROM p"
)
