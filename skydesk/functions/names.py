"""Passenger name normalisation.

Staff type names with stray spaces, in any case and with accents composed or
decomposed. A name's *form* is what remains after Unicode NFC, full case
folding (``ß`` becomes ``ss``), trimming and collapsing inner white space to
one space; two spellings with the same form name the same person.

Spark has no Unicode normalisation or full case folding built in, so the form
is a vectorised pandas UDF: one small per-value helper, run in Arrow batches
inside the tasks that Spark schedules.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def name_form_value(name: str | None) -> str | None:
    """Form of one name: NFC, case folded, trimmed, single spaced."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFC", name).casefold()
    return " ".join(folded.split())


def _is_nfc(name: str) -> bool:
    return unicodedata.is_normalized("NFC", name)


def _has_space_run(name: str) -> bool:
    return any(a.isspace() and b.isspace() for a, b in zip(name, name[1:]))


@F.pandas_udf(T.StringType())
def name_form(names: pd.Series) -> pd.Series:
    """Vectorised :func:`name_form_value`; null stays null."""
    return names.map(name_form_value, na_action="ignore")


_FLAGS = T.StructType(
    [
        T.StructField("trimmed", T.BooleanType()),
        T.StructField("single_spaced", T.BooleanType()),
        T.StructField("nfc", T.BooleanType()),
    ]
)


@F.pandas_udf(_FLAGS)
def name_flags(names: pd.Series) -> pd.DataFrame:
    """Per name: no edge white space, no run of white space, already NFC.

    A null name gives null flags, so rules built on them pass on null input.
    """
    present = names.notna()
    values = names[present]
    out = pd.DataFrame(
        {
            "trimmed": pd.Series(None, index=names.index, dtype="object"),
            "single_spaced": pd.Series(None, index=names.index, dtype="object"),
            "nfc": pd.Series(None, index=names.index, dtype="object"),
        }
    )
    out.loc[present, "trimmed"] = values.map(lambda s: s == s.strip())
    out.loc[present, "single_spaced"] = values.map(lambda s: not _has_space_run(s))
    out.loc[present, "nfc"] = values.map(_is_nfc)
    return out


def name_form_col(name: Column | str) -> Column:
    return name_form(F.col(name) if isinstance(name, str) else name)


# Ship this module's code with the UDFs instead of importing it on the
# executors, so the workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
