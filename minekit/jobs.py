"""Every job by name: the public functions of (spark, data_dir) in the job modules, which return a DataFrame."""

from __future__ import annotations

from inspect import isfunction, signature

from minekit.plans import approx, corpus, graph, incremental, requests, spam
from minekit.streaming import corpus as corpus_stream
from minekit.streaming import graph as graph_stream
from minekit.streaming import requests as requests_stream
from minekit.streaming import spam as spam_stream

_MODULES = (corpus, incremental, approx, requests, graph, spam, corpus_stream, requests_stream, graph_stream, spam_stream)


def _is_job(name: str, value: object, module: object) -> bool:
    own = isfunction(value) and value.__module__ == module.__name__ and not name.startswith("_")
    return own and list(signature(value).parameters)[:2] == ["spark", "data_dir"]


JOBS = {name: value for module in _MODULES for name, value in vars(module).items() if _is_job(name, value, module)}
