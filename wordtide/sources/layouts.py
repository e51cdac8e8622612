"""Schema definitions for all inputs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


@dataclass(frozen=True)
class Layout:
    """An input's schema: column names and types, required columns and column aliases.

    ``parsed`` gives the types that jobs parse some string columns into; a stored table that already
    has those types keeps them. With ``keep_raw``, each numeric or temporal CSV field may be
    malformed, and its original text is also kept in a ``raw_<name>`` column.

    With ``marks_complete``, a ``complete`` column flags rows that have a value in every column of
    their source file or table, declared or not. A stored table keeps its recorded completeness.
    """

    types: Mapping[str, str]
    required: Sequence[str]
    aliases: Mapping[str, Sequence[str]] = field(default_factory=dict)
    parsed: Mapping[str, str] = field(default_factory=dict)
    keep_raw: bool = False
    marks_complete: bool = False

    @property
    def schema(self) -> str:
        """All declared columns as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def locate(self, header: Sequence[str], source_name: str) -> dict[str, int]:
        """Map each declared column to its index in ``header``, trying its name, then aliases."""
        positions = {}
        for name in self.types:
            candidates = [name, *self.aliases.get(name, ())]
            if matches := [
                candidate for candidate in candidates if candidate in header
            ]:
                positions[name] = header.index(matches[0])
            elif name in self.required:
                raise MissingColumnError(
                    f"{source_name} has no column {' or '.join(candidates)}; "
                    f"its columns are {', '.join(header)}"
                )
        return positions


POSTS = Layout(
    types={
        "post_id": "bigint",
        "user_name": "string",
        "user_followers": "string",
        "area_id": "bigint",
        "post_date": "string",
        "text": "string",
        "received_at": "timestamp_ntz",
    },
    required=("post_date", "text"),
    aliases={"post_date": ["date"]},
)

RAW_POSTS = replace(POSTS, keep_raw=True)

AREA_POSTS = replace(POSTS, required=("area_id", *POSTS.required))

UNIGRAMS = Layout(
    types={
        "word1": "string",
        "n": "string",
        "count_date": "string",
        "collector": "string",
        "file_name": "string",
        "received_at": "timestamp_ntz",
    },
    required=("word1", "n", "count_date"),
    aliases={"word1": ["term"], "count_date": ["date", "day"]},
    parsed={"n": "bigint", "count_date": "date"},
    marks_complete=True,
)

UNIGRAM_FILES = replace(UNIGRAMS, required=(*UNIGRAMS.required, "file_name"))

_CASE_ALIASES = {
    "report_date": ["date", "day"],
    "positive_increase": ["positiveIncrease", "value"],
}

DAILY_CASES = Layout(
    types={"report_date": "bigint", "positive_increase": "bigint"},
    required=("report_date", "positive_increase"),
    aliases=_CASE_ALIASES,
)

AREA_CASES = Layout(
    types={"area_id": "bigint", **DAILY_CASES.types, "received_at": "timestamp_ntz"},
    required=("area_id", *DAILY_CASES.required),
    aliases=_CASE_ALIASES,
)

CASE_REVISIONS = Layout(
    types={"revision_id": "bigint", **AREA_CASES.types, "revised_at": "timestamp_ntz"},
    required=("revision_id", *AREA_CASES.required, "revised_at"),
    aliases=_CASE_ALIASES,
)

STOP_WORDS = Layout(types={"word": "string"}, required=("word",))

TERM_LIST = Layout(
    types={"term": "string", "term_pos": "bigint"},
    required=("term", "term_pos"),
    aliases={"term_pos": ["rank"]},
)
