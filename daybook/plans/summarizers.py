"""Summarizers that turn digest requests into raw replies.

A summarizer takes a DataFrame of requests (key columns plus ``request``, a JSON string) and
returns the key columns with ``response`` (the raw reply text), ``model`` and ``error_code``
(``llm_error`` when the call failed, timed out or gave nothing; otherwise null).  Failed rows never
carry exception text or any part of the request.

``CallableSummarizer`` calls a caller-supplied function once per request inside Spark tasks, with
a bounded number of concurrent calls.  ``RecordedReplies`` answers from a log of replies already
received, for backfills and re-publishing without calling a model again.
"""

from __future__ import annotations

import multiprocessing
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.responses import LLM_ERROR
from daybook.operators.digest import latest_replies

REPLY_FIELDS = "response string, model string, error_code string"


class _Caller:
    """Calls a function in a process of its own, which is ended when a call takes too long."""

    def __init__(self, fn: Callable[[str], str], timeout: float):
        self.fn, self.timeout = fn, timeout
        self.process = None

    def _answer(self, line) -> None:
        while True:
            request = line.recv()
            try:
                reply = self.fn(request)
            except Exception:
                reply = None
            line.send(reply if isinstance(reply, str) else None)

    def call(self, request: str) -> str | None:
        """The reply, or none if the call failed or took too long."""
        if self.process is None:
            # a fork needs no pickling of the function, which may be any closure
            fork = multiprocessing.get_context("fork")
            self.line, other = fork.Pipe()
            self.process = fork.Process(target=self._answer, args=(other,), daemon=True)
            self.process.start()
            other.close()
        try:
            self.line.send(request)
            if self.line.poll(self.timeout):
                return self.line.recv()
        except (EOFError, OSError):
            pass  # the call ended its process
        self.close()
        return None

    def close(self) -> None:
        if self.process is not None:
            self.process.kill()
            self.process.join()
            self.line.close()
            self.process = None


class CallableSummarizer:
    """Calls ``fn(request_json) -> raw_reply_json`` once per request; failures become ``llm_error``.

    ``fn`` returns the model service's raw JSON reply, as the replies log stores it; decoding it
    into digest text happens afterwards, in Spark.

    ``max_concurrent`` bounds how many calls run at once across the cluster (one task per slot);
    ``timeout`` seconds bound each call.  There is no retry.  A call that outlives its time is ended with its
    process, and the next request gets a new one, so every request is called once.
    """

    def __init__(self, fn: Callable[[str], str], model: str, max_concurrent: int = 4, timeout: float = 60.0):
        self.fn = fn
        self.model = model
        self.max_concurrent = max_concurrent
        self.timeout = timeout

    def replies(self, requests: DataFrame, keys: list[str]) -> DataFrame:
        fn, model, timeout = self.fn, self.model, self.timeout
        key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in requests.schema.fields if f.name in keys)

        def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            caller = _Caller(fn, timeout)
            try:
                for pdf in batches:
                    replies = [caller.call(request) for request in pdf["request"]]
                    res = pdf[keys].copy()
                    res["response"] = replies
                    res["model"] = model
                    res["error_code"] = [LLM_ERROR if r is None else None for r in replies]
                    yield res
            finally:
                caller.close()

        spread = requests.repartition(self.max_concurrent, *keys)
        return spread.mapInPandas(call_all, f"{key_schema}, {REPLY_FIELDS}")


class RecordedReplies:
    """Answers each request with the latest recorded reply for its key (highest attempt).

    A request without a recorded reply, or whose reply is null (a timeout), fails as ``llm_error``.
    Matching is an equi-join on the request key, so nothing passes through the Spark driver.
    """

    def __init__(self, replies: DataFrame, per_chat: bool = False):
        self.log = latest_replies(replies, per_chat=per_chat)

    def replies(self, requests: DataFrame, keys: list[str]) -> DataFrame:
        d = requests.select(*keys).join(self.log, keys, "left")
        return d.select(
            *keys,
            "response",
            F.when(F.col("response").isNotNull(), F.col("model")).alias("model"),
            F.when(F.col("response").isNull(), F.lit(LLM_ERROR)).alias("error_code"),
        )
