"""Spark session creation, temporary config overrides and concurrent actions."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affect results, so the library also works with an externally created session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# For each config key overridden by ``settings``: its original value, followed by each active context's value.
_CONF_OVERRIDES: dict[tuple[SparkSession, str], dict] = {}
_CONF_LOCK = threading.Lock()


def get_or_create_session(
    app_name: str = "tillwater",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the active session or create one. If ``master`` is omitted, the spark-submit setting is used."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**SETTINGS, **(overrides or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config. Contexts in different threads may exit in any order."""
    token = object()
    with _CONF_LOCK:
        for key, value in values.items():
            _CONF_OVERRIDES.setdefault((spark, key), {None: spark.conf.get(key, None)})[
                token
            ] = value
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            for key in values:
                _remove_override(spark, key, token)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _remove_override(spark: SparkSession, key: str, token: object) -> None:
    values_by_token = _CONF_OVERRIDES[spark, key]
    del values_by_token[token]
    *earlier_values, value = values_by_token.values()
    if not earlier_values:
        del _CONF_OVERRIDES[spark, key]
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
