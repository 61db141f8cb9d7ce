"""Fill-in-middle training examples: a text's middle is moved to its end."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
CHARACTER = "."
RUN = 1 << 20  # units of a long text that one match retains
BATCH = 4 << 20  # characters in a result batch


def unit_cuts(unit: str):
    """A function from a text and two random numbers to its number of units and the ends of prefix and middle.

    One match of ``(unit)*`` retains the end of every repetition, so both cuts
    are looked up. Texts of more than ``RUN`` characters are matched in runs
    of as many units, to bound what is retained.
    """
    import regex

    whole = regex.compile(f"(?s)({unit})*")
    runs = regex.compile(f"(?s)({unit}){{1,{RUN}}}+")

    def cuts(text: str, one: int, two: int) -> tuple[int, int, int, int, int]:
        if len(text) <= RUN:
            match = whole.fullmatch(text)
            if not match:
                raise ValueError("a text doesn't consist of units")
            ends = match.ends(1)
            n = len(ends)
            low, high = sorted((one % (n + 1), two % (n + 1)))
            return n, low, high, ends[low - 1] if low else 0, ends[high - 1] if high else 0
        counts, at = [], [0]
        while at[-1] < len(text):
            match = runs.match(text, at[-1])
            if not match or match.end() == at[-1]:
                raise ValueError("a text doesn't consist of units")
            counts.append(len(match.ends(1)))
            at.append(match.end())
        n = sum(counts)
        low, high = sorted((one % (n + 1), two % (n + 1)))

        def place(units: int) -> int:
            for start, count in zip(at, counts):
                if units <= count:
                    return runs.match(text, start).ends(1)[units - 1] if units else start
                units -= count
            return at[-1]

        return n, low, high, place(low), place(high)
    return cuts


def rearranger(unit: str, markers: tuple[str, str, str], plain_percent: int, spm_percent: int):
    """Worker function: (id, text, draws) to (id, n, form, prefix, middle, output)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = unit_cuts(unit)
        prefix_mark, suffix_mark, middle_mark = markers
        names = ["id", "n_units", "form", "prefix_units", "middle_units", "output"]
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        for batch in batches:
            rows, first, size = [], 0, 0
            for i, (text, draws) in enumerate(zip(batch.column(1), batch.column(2)), 1):
                text, (one, two, three, four) = text.as_py() or "", draws.as_py()
                n, low, high, a, b = cuts(text, one, two)
                if not text or any(m in text for m in markers) or three % 100 >= 100 - plain_percent:
                    rows.append((n, "plain", None, None, text))
                elif four % 100 < spm_percent:
                    output = f"{suffix_mark}{text[b:]}{prefix_mark}{text[:a]}{middle_mark}{text[a:b]}"
                    rows.append((n, "spm", low, high - low, output))
                else:
                    output = f"{prefix_mark}{text[:a]}{suffix_mark}{text[b:]}{middle_mark}{text[a:b]}"
                    rows.append((n, "psm", low, high - low, output))
                size += len(text)
                if size >= BATCH or i == len(batch):
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, i - first), *columns], names)
                    rows, first, size = [], i, 0
    return run


def fill_in_middle(docs: DataFrame, seed: str = "1", plain_percent: int = 10, spm_percent: int = 20,
                   markers: tuple[str, str, str] = MARKERS, unit: str = CHARACTER,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every text at two random places and move the middle to the end.

    A text is cut between repetitions of ``unit``, a regular expression that
    every text repeats from start to end: a character, unless told otherwise.
    Returns one row per input row: the id column, ``n_units``, ``form``,
    ``prefix_units``, ``middle_units`` and ``output``. Form ``psm`` writes
    prefix, suffix, middle, and ``spm`` writes suffix, prefix, middle, each
    after its marker. ``plain_percent`` of the texts, empty ones and those
    that hold a marker keep form ``plain``: the output is the text, and the
    sizes are null. Of the others, ``spm_percent`` take form ``spm``.

    Everything random follows from ``seed`` and the row's id, so a rerun gives
    the same examples; rows of equal id share their draws. Null texts count as
    empty, and a null id draws like an empty one. A marker's first character
    occurs in it only once.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), draws.alias("draws"))
    return rows.mapInArrow(rearranger(unit, markers, plain_percent, spm_percent),
                           f"id {kind}, n_units long, form string, prefix_units long, middle_units long, output string"
                           ).withColumnRenamed("id", id_col)


def original_text(output: Column | str, form: Column | str, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text from which ``fill_in_middle`` made an output of the given form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(f"\\Q{m}\\E" for m in markers), -1)  # the first part is empty
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
