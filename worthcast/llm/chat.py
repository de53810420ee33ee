"""Format conversations as training text, using a role state machine defined by a declarative chat template."""

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, product
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    lag,
    lead,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from worthcast.llm.corpus import map_to_rows, text_or_empty

_ESCAPE = "&"
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class Role(NamedTuple):
    """A state in the role state machine: its turn markers, allowed next roles and loss mask settings."""

    prefix: str
    suffix: str
    followed_by: tuple[str, ...]
    loss_on_text: bool = False
    loss_on_suffix: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: its roles, the roles allowed `first` and `last`, and the start-of-conversation marker.

    `stranger` holds the fallback markers for unknown roles: the prefix, the name/text separator and the suffix.
    """

    roles: Mapping[str, Role]
    first: tuple[str, ...]
    last: tuple[str, ...]
    opening: str = "<s>"
    stranger: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self):
        prefixes = [self.stranger[0], *(role.prefix for role in self.roles.values())]
        if len(set(prefixes)) < len(prefixes):
            raise ValueError("Each role needs a prefix of its own")
        escape_codes = [code for _, code in self._escapes()]
        for marker, other in product(self.marks, self.marks + escape_codes):
            if (
                not marker
                or _ESCAPE in marker
                or _markers_overlap(marker, other)
                or _markers_overlap(other, marker)
            ):
                raise ValueError(
                    f"The mark {marker!r} could not be told from {other!r} or from escaped text"
                )

    @property
    def marks(self) -> list[str]:
        """All distinct control markers in the template."""
        turn_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.prefix, role.suffix)
        )
        return list(
            dict.fromkeys(
                [*filter(None, [self.opening]), *turn_markers, *self.stranger]
            )
        )

    def escape(self, text: Column) -> Column:
        """Replace control markers and the escape character with escape codes such as `&1;`."""
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)), self._escapes(), text
        )

    def unescape(self, text: Column) -> Column:
        """Restore text encoded by `escape`."""
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair[::-1])),
            self._escapes()[::-1],
            text,
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (`role`, `text`) structs, one per turn."""
        fallback_prefix, separator, fallback_suffix = (
            rf"\Q{marker}\E" for marker in self.stranger
        )
        prefixes = "|".join(
            [
                *(rf"\Q{role.prefix}\E" for role in self.roles.values()),
                f"{fallback_prefix}.*?{separator}",
            ]
        )
        suffixes = "|".join(
            [*(rf"\Q{role.suffix}\E" for role in self.roles.values()), fallback_suffix]
        )
        pattern = lit(f"(?s)({prefixes})(.*?)(?:{suffixes})")

        def parse_turn(prefix: Column, body: Column) -> Column:
            unknown_role = self.unescape(
                regexp_extract(prefix, f"(?s){fallback_prefix}(.*){separator}", 1)
            )
            role_name = _map_values(
                prefix,
                {role.prefix: name for name, role in self.roles.items()},
                unknown_role,
            )
            return struct(role_name.alias("role"), self.unescape(body).alias("text"))

        return zip_with(
            *(regexp_extract_all(formatted, pattern, group) for group in (1, 2)),
            parse_turn,
        )

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (marker, f"{_ESCAPE}{index};")
            for index, marker in enumerate([_ESCAPE, *self.marks])
        ]


def _markers_overlap(left: str, right: str) -> bool:
    return (left != right and right in left) or any(
        right.startswith(left[start:]) for start in range(1, len(left))
    )


INSTRUCT = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", followed_by=("user",)),
        "user": Role("[INST]", "[/INST]", followed_by=("assistant",)),
        "assistant": Role(
            "[REPLY]", "</s>", followed_by=("user", "tool"), loss_on_text=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", followed_by=("assistant", "tool")),
    },
    first=("system", "user"),
    last=("assistant",),
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, block_turns: int = 1024
) -> DataFrame:
    """Format each turn and return its `conv_id`, `position`, `segments` (`text`, `loss`) and `violation`.

    Reads `conv_id`, `turn`, `role` and `text`; other columns are ignored. Rows are ordered by turn (nulls last),
    with ties broken by role and text, and duplicates are kept. A null role or text is treated as empty, and rows
    with a null `conv_id` form one conversation. Empty input returns no rows.

    A violation is `unknown_role`, `bad_start`, `bad_order` or `bad_end`. Invalid turns are still formatted, and
    the state machine continues from their role.
    """
    role_name = col("role")
    previous_role = col("previous")
    roles = template.roles
    allowed_roles = _map_values(
        previous_role,
        {name: list(role.followed_by) for name, role in roles.items()},
        lit(list(roles)),
    )
    violation = (
        when(~role_name.isin(*roles), "unknown_role")
        .when(previous_role.isNull() & ~role_name.isin(*template.first), "bad_start")
        .when(~array_contains(allowed_roles, role_name), "bad_order")
        .when(col("is_last") & ~role_name.isin(*template.last), "bad_end")
    )

    def get_role_field(field: str, default: Column) -> Column:
        return _map_values(
            role_name,
            {name: getattr(role, field) for name, role in roles.items()},
            default,
        )

    fallback_prefix, separator, fallback_suffix = map(lit, template.stranger)
    no_loss = lit(False)
    segment_specs = (
        (when(previous_role.isNull(), template.opening).otherwise(""), no_loss),
        (
            get_role_field(
                "prefix", concat(fallback_prefix, template.escape(role_name), separator)
            ),
            no_loss,
        ),
        (template.escape(col("text")), get_role_field("loss_on_text", no_loss)),
        (
            get_role_field("suffix", fallback_suffix),
            get_role_field("loss_on_suffix", no_loss),
        ),
    )
    segments = array(
        *(
            struct(text.alias("text"), loss.alias("loss"))
            for text, loss in segment_specs
        )
    )
    segments = F.filter(segments, lambda segment: segment["text"] != "").alias(
        "segments"
    )
    return _add_turn_positions(turns, block_turns).select(
        "conv_id", "position", segments, violation.alias("violation")
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, part_turns: int = 1024
) -> DataFrame:
    """Format turns and aggregate them into rows of `conv_id`, `part`, `text`, `segments` and distinct `violations`.

    Conversations with more than `part_turns` turns are split into parts, numbered from zero.
    """
    sorted_turns = sort_array(collect_list(struct("position", "segments")))
    return (
        format_turns(turns, template, part_turns)
        .groupBy("conv_id", expr(f"position div {part_turns} AS part"))
        .agg(
            flatten(sorted_turns["segments"]).alias("segments"),
            sort_array(collect_set("violation")).alias("violations"),
        )
        .select(
            "conv_id",
            "part",
            array_join("segments.text", "").alias("text"),
            "segments",
            "violations",
        )
    )


def audit_conversations(
    parts: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Audit `format_conversations` output by hashing each conversation's parsed turns and the text used for the loss."""
    loss_text = array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    parsed_parts = parts.withColumn("turns", template.parse(col("text"))).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(serialized_turns, "").alias("turns"),
        template.unescape(loss_text).alias("loss"),
        length("text").alias("chars"),
        (size("violations") == 0).alias("valid"),
    )
    sorted_parts = parsed_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_to_rows(
        sorted_parts, _compute_digests, f"{_DIGESTS_SCHEMA}, valid boolean"
    )


def _map_values(key: Column, mapping: Mapping[str, object], default: Column) -> Column:
    return coalesce(
        *(when(key == name, lit(value)) for name, value in mapping.items()), default
    )


def _add_turn_positions(turns: DataFrame, block_turns: int) -> DataFrame:
    """Add each turn's `position`, `previous` role and `is_last` flag.

    The state after a turn is just its role, so each block of turn numbers needs only the row count and last role of
    the preceding blocks. This lets a long conversation be distributed across many tasks.
    """
    block_key = struct(
        col("conv_id").cast("long").alias("conv_id"),
        expr(f"turn div {block_turns} AS number"),
    )
    keyed_turns = turns.select(
        block_key.alias("block"),
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    conversation_window = Window.partitionBy("block.conv_id").orderBy(
        asc_nulls_last("block.number")
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    blocks = keyed_turns.groupBy("block").agg(
        count("*").alias("size"), F.max(struct("turn", "role")).alias("last")
    )
    blocks = blocks.select(
        "block",
        (F.sum("size").over(conversation_window) - col("size")).alias("offset"),
        lag("last.role").over(conversation_window).alias("entry_role"),
        lead("size").over(conversation_window).isNull().alias("is_last_block"),
    )
    return keyed_turns.join(blocks, "block").select(
        "block.conv_id",
        "role",
        "text",
        (col("offset") + row_number().over(block_window) - 1).alias("position"),
        coalesce(lag("role").over(block_window), "entry_role").alias("previous"),
        (col("is_last_block") & lead("role").over(block_window).isNull()).alias(
            "is_last"
        ),
    )


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Hash each conversation one part at a time, so memory use does not grow with conversation length."""
    for conv_id, parts in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    ):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        is_valid = True
        for part in parts:
            turns_hash.update(part["turns"].encode())
            loss_hash.update(part["loss"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss"])
            formatted_chars += part["chars"]
            is_valid &= part["valid"]
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, is_valid
