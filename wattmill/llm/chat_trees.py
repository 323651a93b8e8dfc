"""Pack conversations into prefix trees so a model processes shared turns only once.

Sorting conversations by their turns yields depth-first order: each one shares a prefix with the
previous one and appends its remaining turns. A tree can therefore be built in a single pass and
split between any two conversations, which spreads a heavily skewed first turn across tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice, takewhile
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattmill.llm.balance import salted_join, with_row_numbers
from wattmill.llm.chat_template import ChatTemplate
from wattmill.llm.lossless_tokenizers import LosslessTokenizer, get_tokenizer_class
from wattmill.llm.tables import sanitize_text, stored
from wattmill.llm.tokenizing import broadcast_tokenizer

Turn = tuple[str, str]

_BATCH_ROWS = 64
_PART_CACHE_SIZE = 64
_INTERVAL_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_NODE_FIELDS = [
    ("parent", pa.int32()),
    *_INTERVAL_FIELDS,
    ("attends", pa.list_(pa.struct(_INTERVAL_FIELDS))),
]
_TREE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "last_node": pa.int32()})
        ),
    }
)
_DECODED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)


def build_chat_trees(
    turns_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    max_tokens: int = 8192,
    max_conversations: int = 256,
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows into one training example per prefix tree.

    Each tree has ``token_ids`` in depth-first order, ``position_ids`` counted from the root along
    each path, and a ``loss_mask`` selecting the text of ``loss_roles``. Each entry in ``nodes`` is
    a turn, with its ``parent``, its token range ``[start, end)``, and its causal attention
    intervals (``attends``), which cover its ancestors and itself. Each entry in ``conversations``
    references its ``last_node``. The tokenizer is a ``.tiktoken`` rank file or a lossless ``.json``
    definition; the template's markers are added to it as special tokens.

    A tree that would exceed ``max_tokens`` or ``max_conversations`` overflows into a new tree,
    which repeats the shared turns. Conversations are never truncated: an oversized one gets its
    own tree.

    Null roles and texts become empty strings, and invalid UTF-8 is sanitized. Every row is a turn,
    including duplicates. Turns with a null number sort last, and ties are broken by role, then
    text. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty
    input produces no trees.
    """
    definition = broadcast_tokenizer(turns_df.sparkSession, tokenizer_path)
    tokenizer_cls = get_tokenizer_class(tokenizer_path)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        codec = None
        for _, group in groupby(_rows(batches), itemgetter("root", "part")):
            codec = codec or _Codec(
                tokenizer_cls(definition.value, template.markers), template, loss_roles
            )
            tree = _Tree(codec, max_tokens)
            for conversation in group:
                path = [(turn["role"], turn["text"]) for turn in conversation["turns"]]
                while not tree.add(conversation["conv_id"], path):
                    yield tree.row
                    tree = _Tree(codec, max_tokens)
            yield tree.row

    sorted_df = _sort_depth_first(turns_df, max_conversations)
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(build_trees(batches), _TREE_SCHEMA),
        from_arrow_schema(_TREE_SCHEMA),
    )


def read_conversations(
    trees_df: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each conversation from the tokens its last turn attends to, as a model would see it.

    Returns ``conv_id``, the ``formatted`` text, the ``turns`` parsed from it, and ``loss_text``,
    the unescaped text selected by the loss mask.
    """
    definition = broadcast_tokenizer(trees_df.sparkSession, tokenizer_path)
    tokenizer_cls = get_tokenizer_class(tokenizer_path)

    def decode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        codec = None
        for tree in _iter_trees(batches):
            codec = codec or _Codec(
                tokenizer_cls(definition.value, template.markers), template
            )
            for last_node, duplicates in groupby(
                tree["conversations"], itemgetter("last_node")
            ):
                decoded = codec.read_path(tree, last_node)
                yield from (
                    {"conv_id": conv["conv_id"], **decoded} for conv in duplicates
                )

    schema = from_arrow_schema(_DECODED_SCHEMA)
    projected_df = trees_df.select(
        "token_ids", "loss_mask", "nodes.attends", "conversations"
    )
    return projected_df.mapInArrow(
        lambda batches: _to_record_batches(decode_trees(batches), _DECODED_SCHEMA),
        schema,
    )


def _sort_depth_first(turns_df: DataFrame, max_conversations: int) -> DataFrame:
    """Group turns into conversations, partition by ``root`` and ``part``, and sort depth-first."""
    role = sanitize_text("role")
    text = sanitize_text("text")
    turn = F.struct(F.col("turn").isNull(), F.col("turn").cast("long"), role, text)
    typed_turn = turn.cast(
        "struct<unnumbered: boolean, turn: long, role: string, text: string>"
    )
    conversations_df = stored(
        turns_df.groupBy(
            F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("key")
        ).agg(F.sort_array(F.collect_list(typed_turn)).alias("turns"))
    )
    path = F.transform("turns", lambda x: F.xxhash64(x["role"], x["text"]))
    paths_df, _ = with_row_numbers(
        conversations_df.select("key", path.alias("path")), "path", "key"
    )
    roots_df = paths_df.select("key", "row_no", F.col("path")[0].alias("root"))
    root_offsets_df = stored(
        roots_df.groupBy("root").agg(F.min("row_no").alias("first"))
    )
    part = F.floor((F.col("row_no") - F.col("first")) / max_conversations)
    return (
        conversations_df.join(
            salted_join(roots_df, root_offsets_df, ["root"], ["row_no"]), "key"
        )
        .withColumn("part", part)
        .repartition("root", "part")
        .sortWithinPartitions("row_no")
        .select("key.conv_id", "root", "part", "turns")
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _iter_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows like :func:`_rows`, but with the per-token columns as NumPy arrays."""
    for batch in batches:
        rows = _rows([batch.drop_columns(["token_ids", "loss_mask"])])
        for row, ids, mask in zip(rows, batch["token_ids"], batch["loss_mask"]):
            yield dict(
                row, token_ids=np.asarray(ids.values), loss_mask=np.asarray(mask.values)
            )


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


class _Codec:
    """Encodes and decodes turns using a chat template and a tokenizer with its markers added."""

    def __init__(
        self,
        tokenizer: LosslessTokenizer,
        template: ChatTemplate,
        loss_roles: Sequence[str] = (),
    ):
        self._tokenizer = tokenizer
        self._loss_roles = loss_roles
        self._template = template.reserving(tokenizer.reserved)
        self._encode = lru_cache(_PART_CACHE_SIZE)(tokenizer.encode)

    def encode_turn(self, role: str, text: str) -> tuple[list[int], list[bool]]:
        """Return a turn's token IDs and loss mask."""
        prefix, body, suffix = map(self._encode, self._template.format_turn(role, text))
        mask = (
            [False] * len(prefix)
            + [role in self._loss_roles] * len(body)
            + [False] * len(suffix)
        )
        return prefix + body + suffix, mask

    def read_path(self, tree: dict, node: int) -> dict:
        """Decode the conversation ending at ``node`` from the tokens that the node attends to."""
        spans = [slice(span["start"], span["end"]) for span in tree["attends"][node]]
        ids = np.concatenate([tree["token_ids"][span] for span in spans]).tolist()
        mask = np.concatenate(
            [[False], *(tree["loss_mask"][span] for span in spans), [False]]
        )
        loss_texts = [
            self._template.unescape(self._tokenizer.decode(ids[start:end]))
            for start, end in np.flatnonzero(mask[1:] != mask[:-1])
            .reshape(-1, 2)
            .tolist()
        ]
        formatted = self._tokenizer.decode(ids)
        turns = self._template.parse(formatted)
        return {
            "formatted": formatted,
            "turns": turns,
            "loss_text": "".join(loss_texts),
        }


class _Tree:
    """A prefix tree built from conversations added in depth-first order."""

    def __init__(self, codec: _Codec, max_tokens: int):
        self.row: dict[str, list] = {name: [] for name in _TREE_SCHEMA.names}
        self._codec, self._max_tokens = codec, max_tokens
        self._turns: list[Turn] = []
        self._path: list[int] = []

    def add(self, conv_id: int | None, turns: list[Turn]) -> bool:
        """Add a conversation, or return ``False`` if its new turns would exceed the token limit.

        An empty tree accepts a conversation of any length.
        """
        prefix_len = len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(turns, self._turns)))
        )
        new_turns = [self._codec.encode_turn(*turn) for turn in turns[prefix_len:]]
        size = len(self.row["token_ids"])
        if (
            size
            and new_turns
            and size + sum(len(ids) for ids, _ in new_turns) > self._max_tokens
        ):
            return False
        self._turns, self._path = turns, self._path[:prefix_len]
        for ids, mask in new_turns:
            self._extend_path(ids, mask)
        self.row["conversations"].append(
            {"conv_id": conv_id, "last_node": self._path[-1]}
        )
        return True

    def _extend_path(self, ids: list[int], mask: list[bool]) -> None:
        nodes = self.row["nodes"]
        start = len(self.row["token_ids"])
        parent = self._path[-1] if self._path else None
        end = start + len(ids)
        parent_spans = nodes[parent]["attends"] if self._path else []
        position = sum(high - low for low, high in parent_spans)
        is_adjacent = parent_spans and parent_spans[-1][1] == start
        spans = (
            [*parent_spans[:-1], (parent_spans[-1][0], end)]
            if is_adjacent
            else [*parent_spans, (start, end)]
        )
        self._path.append(len(nodes))
        nodes.append({"parent": parent, "start": start, "end": end, "attends": spans})
        self.row["token_ids"] += ids
        self.row["position_ids"] += range(position, position + len(ids))
        self.row["loss_mask"] += mask
