"""Running an external analyser (the refactoring detector) over pending work items.

The analyser is called once per item on the executors, through Arrow batches
(``mapInPandas``).  An analyser error or timeout gives a null document for that
item only.  Analysers must be idempotent: Spark may retry a task, so an item can
be analysed twice.
"""

from __future__ import annotations

import concurrent.futures
import subprocess
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

ANALYSIS_SCHEMA = (
    "item_kind string, pr_id bigint, sha string, clone_url string, result_file string, "
    "document string, status string, seconds double"
)

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_ERROR = "error"
STATUS_TIMEOUT = "timeout"

# An analyser receives one work item (item_kind, pr_id, sha, clone_url, result_file
# and the item's further columns) and returns the result document as text, or None.
Analyser = Callable[[dict], "str | None"]


def _call(analyser: Analyser, item: dict, timeout_s: float) -> tuple[str | None, str]:
    pool = concurrent.futures.ThreadPoolExecutor(max_workers=1)
    try:
        future = pool.submit(analyser, item)
        doc = future.result(timeout=timeout_s)
        return (doc, STATUS_OK) if doc is not None else (None, STATUS_EMPTY)
    except concurrent.futures.TimeoutError:
        return None, STATUS_TIMEOUT
    except Exception:
        return None, STATUS_ERROR
    finally:
        pool.shutdown(wait=False, cancel_futures=True)


def default_parallelism(spark: SparkSession) -> int:
    """Tasks to spread analyses over: a few per core, as single analyses may take long."""
    return 4 * spark.sparkContext.defaultParallelism


def analyse_items(items: DataFrame, analyser: Analyser, timeout_s: float = 300.0,
                  parallelism: int | None = None) -> DataFrame:
    """Apply ``analyser`` to every item row; one output row per item.

    ``parallelism`` spreads the items over that many tasks; the default is
    :func:`default_parallelism`.
    """
    cols = ["item_kind", "pr_id", "sha", "clone_url", "result_file"]
    src = items.repartition(parallelism or default_parallelism(items.sparkSession))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            docs, statuses, seconds = [], [], []
            for item in pdf.to_dict("records"):
                started = time.monotonic()
                doc, status = _call(analyser, item, timeout_s)
                docs.append(doc)
                statuses.append(status)
                seconds.append(time.monotonic() - started)
            out = pdf[cols].copy()
            out["document"] = docs
            out["status"] = statuses
            out["seconds"] = seconds
            yield out

    return src.mapInPandas(run, ANALYSIS_SCHEMA)


def unavailable_analyser(item: dict) -> str | None:
    """Analyser used when no detector is configured: every item stays pending."""
    return None


def command_analyser(argv: list[str], timeout_s: float = 300.0) -> Analyser:
    """Analyser that runs an external command and takes its JSON result from stdout.

    ``argv`` items may use ``{clone_url}``, ``{number}``, ``{sha}``,
    ``{result_file}`` and ``{output}``; ``{output}`` is ``/dev/stdout``, so a
    tool that insists on writing its result to a file writes it to the pipe and
    no file is left on the machine.  The process is killed when it exceeds
    ``timeout_s``; an empty output is no result.
    """
    def fill(arg: str, fields: dict[str, str]) -> str:
        for key, value in fields.items():
            arg = arg.replace("{" + key + "}", value)
        return arg

    def analyse(item: dict) -> str | None:
        fields = {k: "" if v is None else str(v) for k, v in item.items()}
        fields["output"] = "/dev/stdout"
        cmd = [fill(a, fields) for a in argv]
        done = subprocess.run(cmd, timeout=timeout_s, check=True, capture_output=True, text=True)
        return done.stdout if done.stdout.strip() else None

    return analyse
