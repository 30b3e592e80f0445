"""Filter URLs with allowlists and blocklists of any size, stored as sorted 64-bit xxhash digests.

Spark writes the rules to sorted shards in shared storage. Workers memory-map the shards, look up
each batch's digests by binary search, and compare the stored strings so that hash collisions cannot
affect a verdict. Neither the pages nor the rules are joined or broadcast.

Each listed host has an entry with the path lengths of its rules. A URL therefore costs one lookup
per parent domain, plus one per path length for each domain that is listed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from trackpulse.llm.batches import find_run_starts
from trackpulse.llm.mapped import ShardFiles, resolve_array_folder
from trackpulse.llm.rows import unpack_row, with_shard_placeholders
from trackpulse.session import materialize

ALLOW, BLOCK = "allow", "block"

# Must match the seed of Spark's xxhash64, which hashes the rules.
_SEED = 42
# Safe as a separator because it cannot appear in a URL's host or path.
_SEPARATOR = "?"


@dataclass(frozen=True)
class RuleIndex:
    """A sharded lookup index of URL rules, sorted by digest."""

    files: ShardFiles
    shards: int
    max_labels: int
    digest_mask: int

    def longest_rules(self, hosts: Sequence[str], paths: Sequence[str]) -> list[tuple]:
        """Return each URL's longest matching rule and its verdict, or ``(None, None)``."""
        domains_by_host = {host: self._domains(host) for host in hosts}
        distinct_domains = list(
            {domain for domains in domains_by_host.values() for domain in domains}
        )
        path_lengths = self._look_up(distinct_domains, "path_lengths")
        candidates = [
            [
                domain + _SEPARATOR + path[:length]
                for domain in domains_by_host[host]
                for length in path_lengths.get(domain, ())
                if length <= len(path)
            ]
            for host, path in zip(hosts, paths)
        ]
        verdicts = self._look_up(
            list({key for keys in candidates for key in keys}), "verdict"
        )
        longest_matches = (
            max(filter(verdicts.get, keys), key=len, default=None)
            for keys in candidates
        )
        return [
            (key and key.replace(_SEPARATOR, ""), verdicts.get(key))
            for key in longest_matches
        ]

    def _domains(self, host: str) -> list[str]:
        """Return the host and its parent domains, longest first, up to ``max_labels`` labels."""
        labels = host.rsplit(".", self.max_labels)[-self.max_labels :]
        return [".".join(labels[i:]) for i in range(len(labels))]

    def _look_up(self, keys: list[str], column: str) -> dict:
        """Map each of ``keys`` found in the index to its value in ``column``."""
        hashes = (xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys)
        digests = (
            np.fromiter(hashes, np.uint64, len(keys)).view(np.int64) & self.digest_mask
        )
        key_array = pa.array(keys, pa.string())
        shard_ids = digests % self.shards
        results = {}
        order = np.argsort(shard_ids)
        for key_indices in np.split(order, find_run_starts(shard_ids[order]))[1:]:
            entries = self.files[shard_ids[key_indices[0]]]
            stored_digests = entries["digest"].to_numpy()
            positions, ends = (
                stored_digests.searchsorted(digests[key_indices], side)
                for side in ("left", "right")
            )
            # Entries with the same digest are adjacent; compare each key to rule out collisions.
            while (in_range := positions < ends).any():
                key_indices, positions, ends = (
                    key_indices[in_range],
                    positions[in_range],
                    ends[in_range],
                )
                is_match = pc.equal(
                    entries["key"].take(positions), key_array.take(key_indices)
                )
                is_match = is_match.to_numpy(zero_copy_only=False)
                values = entries[column].take(positions[is_match]).to_pylist()
                results.update(
                    zip((keys[index] for index in key_indices[is_match]), values)
                )
                positions = positions + 1
        return results


def build_index(
    rules: DataFrame,
    folder: str | None = None,
    shard_size: int = 1_000_000,
    digest_bits: int = 64,
) -> RuleIndex:
    """Build a sharded index of (``host``, ``path``, ``verdict``) rules in a new ``folder``.

    Rules without a host or verdict are ignored, and a rule without a path matches every path. If
    two rules differ only in verdict, block takes precedence. Any verdict other than allow or block
    fails the job. Lowering ``digest_bits`` causes more collisions but does not change verdicts.
    """
    unknown_verdict_error = raise_error(concat(lit("Unknown verdict: "), "verdict"))
    valid_rules_df = rules.filter(
        (col("host") != "") & col("verdict").isNotNull()
    ).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        when(col("verdict").isin(ALLOW, BLOCK), col("verdict") == BLOCK)
        .otherwise(unknown_verdict_error)
        .alias("blocks"),
    )
    keys = array("host", concat_ws(_SEPARATOR, "host", "path"))
    entries_df = materialize(
        valid_rules_df.withColumn("key", explode(keys))
        .groupBy("key")
        .agg(
            collect_set(F.length("path")).alias("path_lengths"),
            when(F.max("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
            F.max(size(split("host", r"\."))).alias("labels"),
        )
    )
    num_entries, max_labels = entries_df.agg(count("*"), F.max("labels")).first()
    index = RuleIndex(
        ShardFiles(resolve_array_folder(rules.sparkSession, folder, "url-rules")),
        shards=num_entries // shard_size + 1,
        max_labels=max_labels or 1,
        digest_mask=-1 if digest_bits >= 64 else (1 << digest_bits) - 1,
    )

    def write_shard(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        table = table.drop_null().drop_columns("shard").sort_by("digest")
        index.files.save(
            shard, {name: table[name].combine_chunks() for name in table.column_names}
        )
        return pa.table({"shard": [shard]})

    sharded_df = (
        entries_df.drop("labels")
        .withColumn("digest", xxhash64("key").bitwiseAND(index.digest_mask))
        .withColumn("shard", pmod("digest", lit(index.shards)).cast("int"))
    )
    by_shard = with_shard_placeholders(sharded_df, index.shards).groupBy("shard")
    materialize(by_shard.applyInArrow(write_shard, "shard long"))
    return index


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule`` and ``verdict`` columns for each ``url``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule wins, with ties going to the longer host. If no rule matches, ``rule`` is null and
    the verdict is ``default``. The same applies to null URLs and URLs without ``://``, whose host
    and path are empty. Hosts are ASCII-lowercased but not otherwise normalized. Each row is
    classified independently.
    """
    arrow_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})

    @arrow_udf("rule string, verdict string")
    def match_rule_udf(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            index.longest_rules(hosts.to_pylist(), paths.to_pylist()), arrow_type
        )

    url, url_pattern = coalesce("url", lit("")), "://([^/?#]*)([^?#]*)"
    parsed_df = pages.select(
        struct("*").alias("row"),
        _ascii_lower(regexp_extract(url, url_pattern, 1)).alias("host"),
        regexp_extract(url, url_pattern, 2).alias("path"),
    )
    return unpack_row(
        parsed_df.withColumn("found", match_rule_udf("host", "path")),
        host=col("host"),
        path=col("path"),
        rule=col("found.rule"),
        verdict=coalesce("found.verdict", lit(default)),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
