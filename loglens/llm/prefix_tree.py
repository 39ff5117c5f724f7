"""The tree of shared beginnings of conversations that are put together from others.

A rebuilt conversation begins with the first turns of a base conversation and
goes on with turns of its own.  Its texts are never put together.  A sequence of
turns has a fingerprint and a length, and both are composed like a product:
the fingerprint of a head and a suffix follows from theirs.  Every beginning of
a rebuilt conversation so gets its fingerprint from prefix products of the two
originals.

Equal fingerprints make a node of the tree.  Turns are referred to by the SHA-256
of role and text; a node is only accepted if all its members refer to the same
last turn.  As that fixes the fingerprint of the beginning before it as well, all
accepted nodes hold equal turns throughout.  Otherwise the products are taken
again with another base.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.ordered import running_totals
from loglens.session import materialize

# Fingerprints are sums of turn values times powers of a base, one sum for each of these primes.
PRIMES = (2147483647, 2147483629, 2147483587)
PRINTS = [f"f{i}" for i in range(len(PRIMES))]
NODE = ["depth", *PRINTS]
# A turn's SHA-256 as four integers.
WORDS = ["w0", "w1", "w2", "w3"]
# Turns whose running sums are taken by one task, and ids joined to one text.
STRETCH = 1 << 16


def _times_power(value: Column, base: int, exponent: Column, prime: int) -> Column:
    """``value`` times ``base`` to the power ``exponent`` (0 to 2^32), modulo ``prime``."""
    for shift in range(0, 32, 4):
        powers = F.array(*[F.lit(pow(base, digit << shift, prime)).cast("long") for digit in range(16)])
        value = value * powers[F.shiftright(exponent, shift).bitwiseAND(F.lit(15)).cast("int")] % prime
    return value


def _placed(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, pos, size, w0 .. w3), pos counting from 1 within the conversation.

    Range partitions split a very long conversation, and rows of one partition
    are numbered by their place in it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    # Bounds of ranges are kept on the driver, so they only hold the beginning of a text.
    beginning = F.substring(F.concat("role", F.lit("\0"), "text"), 1, 32)
    ranged = rows.repartitionByRange("conv_id", "turn", beginning).sortWithinPartitions("conv_id", "turn", "role", "text")
    # A role's length before it keeps role and text apart.
    digest = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")), 256)
    words = [F.conv(F.substring(digest, 16 * i + 1, 16), 16, -10).cast("long").alias(w) for i, w in enumerate(WORDS)]
    numbered = materialize(ranged.select("conv_id", F.monotonically_increasing_id().alias("at"), F.octet_length("text").cast("long").alias("size"), *words))
    part = F.shiftright("at", 33).alias("part")
    parts = numbered.groupBy("conv_id", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("start"))
    return numbered.withColumn("part", part).join(starts, ["conv_id", "part"]).select("conv_id", (F.col("at") + F.col("start")).alias("pos"), "size", *WORDS)


def _prefixes(placed: DataFrame, bases: list[int]) -> DataFrame:
    """``placed`` with the fingerprint of each original conversation up to each turn."""
    terms = {f"t{i}": _times_power(F.pmod(F.col(WORDS[i]), F.lit(p)), b, F.col("pos"), p) for i, (p, b) in enumerate(zip(PRIMES, bases, strict=True))}
    summed = running_totals(placed.withColumns(terms), ["conv_id"], "pos", list(terms), bucket_col=F.floor(F.col("pos") / STRETCH))
    return materialize(summed.select("conv_id", "pos", "size", *WORDS, *[(F.col(f"cum_t{i}") % p).alias(f"f{i}") for i, p in enumerate(PRIMES)]))


def _cuts(prefixes: DataFrame, base: Column, head: Column) -> DataFrame:
    """Per conversation: turns it skips (head), turns it takes from its base (kept), its new length, and the fingerprints at both cuts."""
    sizes = prefixes.groupBy("conv_id").agg(F.max("pos").alias("n"))
    convs = sizes.select("conv_id", "n", base.cast("long").alias("base"), head.cast("long").alias("head"))
    convs = convs.join(sizes.select(F.col("conv_id").alias("base"), F.col("n").alias("of_base")), "base", "left")
    convs = convs.withColumn("kept", F.least("head", F.coalesce("of_base", F.lit(0))))
    for side, conv, at in (("b", "base", "kept"), ("o", "conv_id", "head")):
        ends = prefixes.select(F.col("conv_id").alias(conv), F.col("pos").alias(at), *[F.col(f).alias(side + f) for f in PRINTS])
        convs = convs.join(ends, [conv, at], "left")
    found = [F.coalesce(side + f, F.lit(0)).alias(side + f) for side in "bo" for f in PRINTS]
    length = F.col("kept") + F.greatest(F.col("n") - F.col("head"), F.lit(0))
    return materialize(convs.select("conv_id", "base", "head", "kept", length.alias("length"), *found))


def _beginnings(prefixes: DataFrame, cuts: DataFrame, bases: list[int]) -> DataFrame:
    """Every beginning of every rebuilt conversation, from none of its turns to all."""
    carried = ["conv_id", "depth", *PRINTS, "size", *WORDS, (F.col("depth") == F.col("length")).alias("ends")]
    nothing = cuts.withColumns({"depth": F.lit(0).cast("long"), **{c: F.lit(0).cast("long") for c in [*PRINTS, "size", *WORDS]}})
    heads = cuts.select("conv_id", "base", "kept", "length").join(prefixes.withColumnRenamed("conv_id", "base"), "base").where("pos <= kept")
    own = prefixes.join(cuts, "conv_id").where("pos > head")
    moved = {}
    for i, (p, b) in enumerate(zip(PRIMES, bases, strict=True)):
        suffix = F.pmod(F.col(f"f{i}") - F.col(f"of{i}"), F.lit(p))
        moved[f"f{i}"] = (F.col(f"bf{i}") + _times_power(suffix, pow(b, -1, p), F.col("head") - F.col("kept"), p)) % p
    own = own.withColumns(moved).withColumn("depth", F.col("pos") - F.col("head") + F.col("kept"))
    return materialize(nothing.select(*carried).union(heads.withColumn("depth", F.col("pos")).select(*carried)).union(own.select(*carried)))


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of conversations that end there, in order and joined by commas.

    The ids of a node reached by very many conversations are joined in
    stretches, which one task then reads one after the other.
    """
    order = [*NODE, "conv_id"]
    numbered = materialize(ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    texts = numbered.groupBy(*NODE, F.floor(F.col("at") / STRETCH).alias("stretch")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, sha = None, None
        for batch in batches:
            done = []
            for *node, ids in zip(*[batch[c] for c in [*NODE, "ids"]], strict=True):
                if node == now:
                    sha.update(b"," + ids.encode())
                    continue
                if now:
                    done.append((*now, sha.hexdigest()))
                now, sha = node, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if now:
            yield pd.DataFrame([(*now, sha.hexdigest())], columns=[*NODE, "ends_sha256"])

    ordered = texts.repartition(*NODE).sortWithinPartitions(*NODE, "stretch")
    return ordered.select(*NODE, "ids").mapInPandas(digest, ", ".join(f"{c} long" for c in NODE) + ", ends_sha256 string")


def prefix_tree(turns: DataFrame, base: Column | None = None, head: Column | None = None) -> DataFrame:
    """One row per distinct beginning of the rebuilt conversations.

    ``turns`` has conv_id, turn, role and text; turns are ordered by number,
    missing ones first, then by role and text, and a null role or text counts
    as empty.  Turns without a conv_id are left out.  ``base`` and ``head`` are
    expressions of conv_id: the first ``head`` turns of a conversation are
    replaced by those of conversation ``base``, fewer if it has fewer.  By
    default conversations stay as they are.

    Returns conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens and ends_sha256.  A node's members are
    the conversations that begin with its turns.  ``saved_tokens`` adds up, over
    the node and all below it, the UTF-8 bytes of the last text for every member
    but one: what storing each text once per node saves.  ``ends_sha256`` covers
    the members that end at the node.  Without conversations there is no node.
    """
    placed = materialize(_placed(turns))
    for attempt in count():
        numbers = random.Random(attempt)
        bases = [numbers.randrange(2, p) for p in PRIMES]
        prefixes = _prefixes(placed, bases)
        cuts = _cuts(prefixes, F.col("conv_id") if base is None else base, F.lit(0) if head is None else head)
        begun = _beginnings(prefixes, cuts, bases)
        differ = [F.min(w) != F.max(w) for w in WORDS]
        nodes = begun.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("size").alias("size"),
            F.count_if("ends").alias("n_ends"),
            *[F.min(w).alias(w) for w in WORDS[: len(PRIMES)]],
            (differ[0] | differ[1] | differ[2] | differ[3]).alias("mixed"),
        )
        nodes = materialize(nodes)
        if nodes.where("mixed").isEmpty():
            break
    return _with_subtrees(nodes, begun, bases)


def _with_subtrees(nodes: DataFrame, begun: DataFrame, bases: list[int]) -> DataFrame:
    """Links and sums over subtrees, without walking the tree.

    A node belongs to its smallest member, so each conversation owns a chain of
    nodes down to its end.  The nodes below a node are then the whole chains of
    its members, apart from what its own chain holds above it.
    """
    up = {"up_depth": F.col("depth") - 1}
    for i, (p, b) in enumerate(zip(PRIMES, bases, strict=True)):
        up[f"up_f{i}"] = F.pmod(F.col(f"f{i}") - _times_power(F.pmod(F.col(WORDS[i]), F.lit(p)), b, F.col("depth"), p), F.lit(p))
    saved = (F.col("n_convs") - 1) * F.col("size")
    linked = running_totals(nodes.withColumns(up).withColumn("saved", saved), ["conv_id"], "depth", ["saved"], bucket_col=F.floor(F.col("depth") / STRETCH))
    linked = materialize(linked.withColumn("above", F.col("cum_saved") - F.col("saved")).select(*NODE, *up, "conv_id", "n_convs", "n_ends", "saved", "above"))

    children = linked.where("depth > 0").groupBy(*[F.col(c).alias(c.removeprefix("up_")) for c in up]).agg(F.count("*").alias("n_children"))
    parents = linked.select(*[F.col(c).alias("up_" + c) for c in NODE], F.col("conv_id").alias("parent_conv_id"))
    # All members of a leaf end there, and one of them owns it.
    chains = linked.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_ends") == F.col("n_convs")).alias("leaves"))
    below = begun.select("conv_id", *NODE).join(chains, "conv_id").groupBy(*NODE).agg(F.sum("saved").alias("in_chains"), F.sum("leaves").alias("n_leaves"))
    whole = linked.join(below, NODE).join(children, NODE, "left").join(_end_digests(begun.where("ends")), NODE, "left").join(parents, list(up), "left")
    return whole.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        (F.col("in_chains") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
