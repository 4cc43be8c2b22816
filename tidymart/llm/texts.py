"""Words of whole texts, and Python functions over text columns in Arrow batches.

Words are found on UTF-8 bytes: a table maps A-Z to lower case and every separator to a space,
so splitting runs at the speed of ``bytes.split`` and is exact for any script, since the bytes of
non-ASCII characters never equal an ASCII separator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Letters, digits and everything beyond ASCII belong to words; A-Z count as a-z.
ALNUM_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))
# Only white space separates words; A-Z count as a-z.
SPACED_WORDS = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# The same alphanumeric words as a pattern on the original text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: bytes | None, table: bytes = ALNUM_WORDS) -> list[bytes]:
    """The words of a UTF-8 text, A-Z lower-cased; none for a missing text."""
    return text.translate(table).split() if text else []


SLICE_ROWS = 512  # texts handled at once in Python, which bounds the memory of its objects


def slices(batches: Iterator) -> Iterator:
    """Arrow arrays or record batches in slices of at most SLICE_ROWS rows."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def gathered(batches: Iterator[pa.Array], size: int) -> Iterator[list]:
    """The values of Arrow arrays, put together until they take ``size`` bytes or more."""
    held: list = []
    taken = 0
    for batch in slices(batches):
        held += batch.to_pylist()
        taken += batch.nbytes
        if taken >= size:
            yield held
            held, taken = [], 0
    if held:
        yield held


def map_texts(text: Column, returns: str, prepare: Callable[[], Callable[[list], Iterable]], *, together: int = 0) -> Column:
    """Apply a Python function to the values of ``text``, given as UTF-8 bytes or None.

    ``prepare()`` runs once per task and returns a function from a list of values to one result
    for each, so that lookup structures are built where they are used. ``returns`` is the result
    type in SQL form; a result of a struct type is a tuple in field order. The function gets a few
    hundred texts at a time, or with ``together`` as many as take that many bytes.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    @F.arrow_udf(returns)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for values in gathered(batches, together):
            found = list(function(values))
            if pa.types.is_struct(arrow_type):
                columns = zip(*found) if found else [()] * arrow_type.num_fields
                yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow_type)],
                                                 fields=list(arrow_type))
            else:
                yield pa.array(found, arrow_type)

    return apply(text.cast("binary"))
