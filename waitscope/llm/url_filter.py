"""URL allow/block filtering by longest matching rule, using a broadcast trie.

The trie is keyed by reversed host labels followed by path segments, so one traversal finds every
rule that matches a URL. Pages are never shuffled, so hosts with many pages cause no skew.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.llm.batches import (
    iter_hash_blocks,
    share,
    temp_column_name,
    with_arrow_columns,
)
from waitscope.operators.checkpoints import checkpoint_as_parquet

ALLOW, BLOCK = "allow", "block"

# Approximate memory budget for the trie built from one block of rules.
RULE_BLOCK_BYTES = 128 << 20
_NODE_BYTES = 300

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# (rule length, host length, verdict, rule text); the greatest tuple takes precedence.
Match = tuple[int, int, str, str]
_MATCH_TYPE = "struct<length: int, host_length: int, verdict: string, rule: string>"


class RuleTrie:
    """A trie of nested dicts. Integer sentinel keys can't collide with labels or path segments."""

    _PATHS, _ENDINGS = 0, 1

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self._root: dict = {}
        for host, path, verdict in rules:
            *segments, last_segment = path.split("/")
            node = self._root
            for key in (
                *reversed(host.split(".")),
                self._PATHS,
                *segments,
                self._ENDINGS,
            ):
                node = node.setdefault(key, {})
            # A rule's last segment is matched as a prefix, so index it by length.
            prefixes = node.setdefault(len(last_segment), {})
            match = (len(host) + len(path), len(host), verdict, host + path)
            prefixes[last_segment] = max(match, prefixes.get(last_segment, match))

    def longest_match(self, host: str, path: str) -> Match | None:
        """Return the highest-precedence matching rule, or None if no rule matches."""
        return max(self._matches(host, path), default=None)

    def _matches(self, host: str, path: str) -> Iterator[Match]:
        host_node, segments = self._root, path.split("/")
        for label in reversed(host.split(".")):
            if not (host_node := host_node.get(label)):
                return
            path_node = host_node.get(self._PATHS)
            for segment in segments:
                if not path_node:
                    break
                for length, prefixes in path_node.get(self._ENDINGS, {}).items():
                    if match := prefixes.get(segment[:length]):
                        yield match
                path_node = path_node.get(segment)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    block_bytes: int = RULE_BLOCK_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matched ``rule`` and its ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased; the path continues up to a ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of ``allow`` or ``block``. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path; a null path matches any path.
    The longest rule takes precedence, with ties broken by longer host and then in favor of
    ``block``. Rules with a missing host or an invalid verdict are ignored. If no rule matches,
    ``rule`` is null and the verdict is ``default``. Duplicate pages are evaluated independently,
    and duplicate rules have no additional effect.

    A rule set too large for a single broadcast is applied in blocks, with the same result.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    url_pattern = "://([^/?#]*)([^?#]*)"
    best_match_col = temp_column_name()
    match_col = temp_column_name()
    result = pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(url, url_pattern, 1), _UPPER, _LOWER),
            "path": F.regexp_extract(url, url_pattern, 2),
            best_match_col: F.lit(None).cast(_MATCH_TYPE),
        }
    )
    n_nodes = F.regexp_count(F.concat("host", "path"), F.lit("[./]")) + 4
    for block_index, block in enumerate(
        iter_hash_blocks(_clean_rules(rules), n_nodes * _NODE_BYTES, block_bytes)
    ):
        # Checkpoint between blocks so that each task holds only one trie in memory at a time.
        result = _with_rule_match(
            checkpoint_as_parquet(result) if block_index else result, block, match_col
        )
        result = result.withColumn(
            best_match_col, F.greatest(best_match_col, match_col)
        ).drop(match_col)
    output_columns = {
        "rule": F.col(best_match_col)["rule"],
        "verdict": F.coalesce(F.col(best_match_col)["verdict"], F.lit(default)),
    }
    return result.withColumns(output_columns).drop(best_match_col)


def _clean_rules(rules: DataFrame) -> DataFrame:
    return rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        F.translate("host", _UPPER, _LOWER).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )


def _with_rule_match(pages: DataFrame, rules: pa.Table, output_col: str) -> DataFrame:
    trie = share(pages.sparkSession, RuleTrie(zip(*rules.to_pydict().values())))

    def match_batch(hosts: pa.Array, paths: pa.Array) -> dict:
        return {
            output_col: list(
                map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())
            )
        }

    return with_arrow_columns(
        pages, match_batch, f"{output_col} {_MATCH_TYPE}", F.col("host"), F.col("path")
    )
