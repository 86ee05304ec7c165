"""Casts of text that never change a value: what can't be held exactly fails the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def readable_as(col: Column, kind: str) -> Column:
    """``col`` as ``kind`` where its text denotes exactly such a value, else NULL.

    A number may have more decimals than the type only if they are zeros, so
    ``40.0`` is the whole number 40, while ``40.5`` and ``1e-13`` are none.
    """
    text = F.btrim(col)
    if kind != "bigint" and not kind.startswith("decimal"):
        return col.try_cast(kind)
    scale = int(kind.rstrip(")").split(",")[1]) if "," in kind else 0
    exact = text.rlike(rf"^[+-]?\d*(\.\d{{0,{scale}}}0*)?\z") | text.rlike(r"^[+-]?\d+[eE]\+?\d+\z")
    return F.when(exact, text.try_cast(f"decimal(38,{scale})").try_cast(kind))


def exact_cast(name: str, kind: str) -> Column:
    """The text column ``name`` as ``kind``; the job fails on text that the type can't hold unchanged."""
    text = F.col(f"`{name}`")
    value = readable_as(text, kind)
    message = F.concat(F.lit(f"{name} can't be read as {kind}: "), text)
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(F.raise_error(message).cast(kind))
