"""Scanning texts for credentials.

All rules are compiled into one deterministic automaton (see ``automaton``), so a text
is read once whatever their number.  Spans are in characters and refer to the text as
given, so callers can mask or cut them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .automaton import Automaton, Rule
from .textbytes import raw_texts, slices

#: Assigned passwords and keys, access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=12, group=2, ignore_case=True),
    Rule("access", "AKIA[A-Z0-9]+", least=18),
    Rule("hex", "[0-9a-f]{16,}"),
)
#: Formats that providers publish: code hosting tokens, private key files, signed web tokens, passwords in addresses.
PROVIDER_RULES = (
    Rule("hosting", "gh[opsur]_[A-Za-z0-9]+", least=40),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
    Rule("address", r"://[A-Za-z0-9._-]+:[A-Za-z0-9._~!*+-]+@"),
)
RULES = BASE_RULES + PROVIDER_RULES

SPAN = "struct<kind:string,start:bigint,end:bigint>"


@lru_cache(maxsize=4)
def compiled(rules: tuple[Rule, ...]) -> Automaton:
    """The automaton of ``rules``, built once."""
    return Automaton(rules)


def text_spans(texts: list[bytes], automaton: Automaton) -> list[list[dict]]:
    """The spans found in each text, by start and then in the order of the rules."""
    data = b"\n".join(texts) + b"\n"
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    found = automaton.matches(data)
    out: list[list[dict]] = [[] for _ in texts]
    owners = np.searchsorted(bounds, [start for start, _, _ in found], side="right") - 1
    at, characters, current = 0, 0, -1  # characters of the current text before byte ``at``
    for (start, rule, end), owner in zip(found, owners.tolist()):
        if owner != current:
            current, at, characters = owner, int(bounds[owner]), 0
        characters += len(data[at:start].decode())
        at = start
        out[owner].append({"kind": automaton.rules[rule].kind, "start": characters,
                           "end": characters + len(data[start:end].decode())})
    return out


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The credentials in each text of ``docs`` (``doc_id``, ``text``): ``doc_id`` and ``spans``.

    ``spans`` is an array of (kind, start, end), in characters, end exclusive, sorted by start and then in
    the order of ``rules``.  Matches of one rule do not overlap; those of different rules may.  There is one
    row for each row given, repeated ones included; a null or empty text has no spans, and an empty table
    gives no rows.  Texts of any length are read whole, one after another, within a few times their size of
    memory.  Other columns are ignored, whatever their names.
    """
    automaton = compiled(rules)  # sent to the tasks as arrays

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for part in slices(batches, "text"):
            spans = text_spans(raw_texts(part.column("text")), automaton)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans array<{SPAN}>")


def span_text(spans: Column | str) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
