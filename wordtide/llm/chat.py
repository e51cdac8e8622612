"""Format conversations as training windows that fit a token budget, with a loss mask.

Each turn is serialized as ``### role: text</turn>`` plus a line feed. Delimiters inside roles and
texts are escaped, so content cannot inject or terminate a turn and every window parses losslessly.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wordtide.llm.expressions import null_to_empty
from wordtide.llm.frames import checkpoint_for_join
from wordtide.llm.ordering import with_exclusive_prefix_sums
from wordtide.llm.tokenizer_files import TokenizerFile

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
# Escape sequence for each reserved string. The backslash must be escaped first and unescaped last.
TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
ROLE_ESCAPES = TEXT_ESCAPES | {":": r"\c"}

_WINDOW_TYPE = pa.struct(
    {
        "first_turn": pa.int64(),
        "n_repeated": pa.int32(),
        "n_new": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32()})),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
    }
)
# Number of sections that a task formats per batch.
_BATCH_ROWS = 64


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for literal, replacement in escapes.items():
        text = F.replace(text, F.lit(literal), F.lit(replacement))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    return _escape(
        text,
        {replacement: literal for literal, replacement in reversed(escapes.items())},
    )


def parse_turns(window_text: Column) -> Column:
    """Parse a window's text back into the original ``(role, text)`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role_end = F.instr(turn, ROLE_END)
        role = F.substr(
            turn, F.lit(len(TURN_START) + 1), role_end - len(TURN_START) - 1
        )
        text = F.substr(turn, role_end + len(ROLE_END))
        return F.struct(
            _unescape(role, ROLE_ESCAPES).alias("role"),
            _unescape(text, TEXT_ESCAPES).alias("text"),
        )

    return F.transform(
        F.filter(F.split(window_text, TURN_END), lambda turn: turn != ""), parse_turn
    )


def extract_loss_texts(window_text: Column, loss_spans: Column) -> Column:
    """Extract the original, unescaped text of each loss span in a window."""
    span_texts = F.transform(
        loss_spans, lambda span: F.substr(window_text, span.start + 1, span.length)
    )
    return F.transform(span_texts, lambda text: _unescape(text, TEXT_ESCAPES))


def plan_windows(
    token_counts: list[int], n_context: int, has_system: bool, budget: int, history: int
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's repeated and new turns, given per-turn token counts.

    The first ``n_context`` turns belong to earlier windows and can only be repeated as context.
    """
    offsets = [0, *accumulate(token_counts)]
    start = n_context
    while start < len(token_counts):
        n_pinned = int(has_system and start > 0)
        remaining_budget = budget - offsets[n_pinned]
        # Include at least one new turn, and avoid a window containing only the system turn.
        min_stop = min(max(start, int(has_system)) + 1, len(token_counts))
        earliest_start = bisect_left(offsets, offsets[min_stop] - remaining_budget)
        history_start = min(max(start - history, earliest_start, n_pinned), start)
        stop = max(
            bisect_right(offsets, offsets[history_start] + remaining_budget) - 1,
            min_stop,
        )
        yield [*range(n_pinned), *range(history_start, start)], range(start, stop)
        start = stop


def _build_section_windows(
    section: dict, encode: Callable[[str], list[int]], budget: int, history: int
) -> Iterator[dict]:
    turns = section["turns"]
    parts = [
        (TURN_START + turn["role"] + ROLE_END, turn["text"], TURN_END) for turn in turns
    ]
    token_ids = [[encode(part) for part in turn] for turn in parts]
    token_counts = [sum(map(len, turn)) for turn in token_ids]
    n_context = sum(turn["place"] < section["start"] for turn in turns)
    has_system = turns[0]["place"] == 0 and turns[0]["role"] == "system"

    for repeated_indices, new_indices in plan_windows(
        token_counts, n_context, has_system, budget, history
    ):
        texts = []
        n_chars = 0
        loss_spans = []
        input_ids = []
        loss_mask = []
        for i in [*repeated_indices, *new_indices]:
            is_target = i in new_indices and turns[i]["role"] == "assistant"
            for part, part_ids, in_loss in zip(
                parts[i], token_ids[i], (False, is_target, False)
            ):
                if in_loss:
                    loss_spans.append({"start": n_chars, "length": len(part)})
                texts.append(part)
                n_chars += len(part)
                input_ids += part_ids
                loss_mask += [in_loss] * len(part_ids)
        yield {
            "first_turn": section["start"] + new_indices.start - n_context,
            "n_repeated": len(repeated_indices),
            "n_new": len(new_indices),
            "text": "".join(texts),
            "loss_spans": loss_spans,
            "input_ids": input_ids,
            "loss_mask": loss_mask,
            "over_budget": len(input_ids) > budget,
        }


def _assign_sections(turns: DataFrame, history: int, section_turns: int) -> DataFrame:
    """Add each turn's section offset (``start``) and, where needed, its own index (``place``).

    Most conversations fit in one section and get 0 for both. Longer ones are indexed without
    collecting them in a single task, and the system turn and preceding ``history`` turns are
    replicated into each later section.
    """
    turn_counts = turns.groupBy("conversation").agg(F.count("*").alias("length"))
    long_conversations = checkpoint_for_join(
        turn_counts.where(F.col("length") > section_turns)
    )
    zero = F.lit(0).cast("long")
    single_section_df = turns.withColumns({"place": zero, "start": zero})
    if long_conversations.isEmpty():
        return single_section_df

    indexed_df = with_exclusive_prefix_sums(
        turns.join(long_conversations, "conversation"),
        ["conversation"],
        ["order", "role", "text"],
        place=F.lit(1),
    )
    is_system = (F.col("place") == 0) & (F.col("role") == "system")
    last_dependent_turn = F.least(
        F.col("length") - 1, F.when(~is_system, F.col("place") + history)
    )
    own_section_start = F.col("place") - F.col("place") % section_turns
    section_starts = F.sequence(
        own_section_start, last_dependent_turn, F.lit(section_turns).cast("long")
    )
    multi_section_df = indexed_df.withColumn("start", F.explode(section_starts)).drop(
        "length"
    )
    return single_section_df.join(
        long_conversations, "conversation", "anti"
    ).unionByName(multi_section_df)


def format_conversations(
    turns: DataFrame,
    tokenizer: TokenizerFile,
    budget: int = 2048,
    history: int = 2,
    section_turns: int = 1024,
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows into windows of at most ``budget`` tokens.

    Turns are never split, and each is new in exactly one window. Later windows repeat the initial
    system turn, followed by up to ``history`` previous turns if they fit. The loss covers only the
    text of new assistant turns, so no turn is trained on twice. A new window also starts every
    ``section_turns`` turns, which limits how much of one conversation a task holds in memory.

    Output columns: ``conv_id``; ``first_turn``, the 0-based index of the first new turn; the turn
    counts ``n_repeated`` and ``n_new``; ``text`` and its ``loss_spans``, in 0-based code points;
    ``input_ids`` and their ``loss_mask``; and ``over_budget``, set when a turn is too long to fit
    and is kept untruncated.

    Null texts and roles become empty strings, and rows with a null ``conv_id`` form one
    conversation. Null turn numbers sort last, ties are broken by role and text, and duplicate rows
    are separate turns. Other columns are ignored, and empty input produces empty output.
    """
    if budget < 1 or not 0 <= history < section_turns:
        raise ValueError(
            "budget must be positive, and history from 0 to below section_turns"
        )
    turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(F.isnull("turn").alias("unnumbered"), "turn").alias("order"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )

    def escape_turn(turn: Column) -> Column:
        role = _escape(F.make_valid_utf8(turn["role"]), ROLE_ESCAPES)
        text = _escape(F.make_valid_utf8(turn["text"]), TEXT_ESCAPES)
        return F.struct(
            turn["place"].alias("place"), role.alias("role"), text.alias("text")
        )

    sorted_turns = F.sort_array(
        F.collect_list(F.struct("place", "order", "role", "text"))
    )
    sections = _assign_sections(turns, history, section_turns).groupBy(
        "conversation", "start"
    )
    sections = sections.agg(F.transform(sorted_turns, escape_turn).alias("turns"))

    @F.arrow_udf(from_arrow_type(pa.list_(_WINDOW_TYPE)))
    def build_windows(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokenizer.encoder()
        for array in arrays:
            for start in range(0, len(array), _BATCH_ROWS):
                batch = array.slice(start, _BATCH_ROWS).to_pylist()
                windows = [
                    list(_build_section_windows(section, encode, budget, history))
                    for section in batch
                ]
                yield pa.array(windows, pa.list_(_WINDOW_TYPE))

    return sections.select(
        "conversation.conv_id", F.inline(build_windows(F.struct("start", "turns")))
    )
