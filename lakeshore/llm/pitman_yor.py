"""Language-model scores from a hierarchical Pitman-Yor model of word triples.

Each pair of preceding words is a restaurant that serves next words. Its parent
is the restaurant of the last word alone, whose parent is the one restaurant
over all words, with a base uniform over the vocabulary and one unknown word.
Every table of a restaurant is a customer of its parent. Given the rest, the
number of tables at which a word's n customers sit has the weights
S(n, t) * a**t, with S the generalised Stirling numbers of the discount; Gibbs
sweeps draw it from these, and the predictive probabilities of several draws
are averaged. While tables are drawn, the smoothed frequency of the word stands
for the parent's probability of it.

Texts are gathered in blocks. A block sends each distinct word, pair or triple
once, with its count, to the bucket of its restaurant; the bucket seats the
customers of all blocks and answers each block in the order asked, so that no
keys travel back. A restaurant with very many customers is split over several
buckets by word, and its totals are summed where they are used.

Most pairs and triples of a large corpus occur once. Their one customer has one
table whatever is drawn, so that only the number of such customers is sent. To
find them, blocks first compare short hashes of their pairs: a triple whose
first or last two words occur together nowhere else occurs nowhere else. Two
pairs with the same short hash are merely sent in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import bound_batches, held_out, staged
from lakeshore.llm.words import laid_out, mix, span_hashes, word_spans
from lakeshore.sources.tables import read_table

#: Preceding words that the longest contexts have.
DEPTH = 2
DISCOUNT, STRENGTH = 0.8, 1.0
#: Gibbs sweeps that only settle the tables, and draws that are averaged.
SETTLING_SWEEPS, DRAWS = 2, 4
#: Counts up to here are drawn exactly; larger ones are seated in growing groups.
EXACT_COUNT = 32
#: Tokens of a block, and about as many seats of a bucket.
BLOCK_TOKENS = 1_000_000
FOLDS = 10
BASE_WEIGHT = 0.1
END = np.uint64(0)
#: Bits of hashes on their way that tell the restaurants of a bucket apart, and the words of a restaurant.
PLACE_BITS, DISH_BITS = 48, 40
#: Bits by which the pairs of a bucket are compared; about one pair in 200 is taken for another.
PAIR_BITS = 26
SCORE_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double")
BLOCK_SCHEMA = "block long, doc_id array<long>, held_out array<boolean>, n_tokens array<long>, tokens binary, words binary"
#: Customers, and their tables in all draws together.
SEATED = np.dtype([("customers", "<u8"), ("tables", "<u8")])
PAIR_SCHEMA = "bucket long, block long, pairs binary"
REQUEST_SCHEMA = "bucket long, block long, places binary, sizes binary, alone binary, words binary, n binary, chance binary"
ANSWER_SCHEMA = "depth int, block long, bucket long, own binary, tables binary, totals binary, customers long, seated double"


def _packed(values: np.ndarray, ascending: bool = False) -> bytes:
    """Compressed values, first bytes first; (mostly) ascending ones as differences."""
    import zstandard

    if ascending:
        values = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(columns, kind: str | type, ascending: bool = False) -> np.ndarray:
    """The arrays of all rows of a binary column, one after another."""
    import zstandard

    unpack, size = zstandard.ZstdDecompressor().decompress, np.dtype(kind).itemsize
    parts = [np.ascontiguousarray(np.frombuffer(unpack(value), np.uint8).reshape(size, -1).T).view(kind).ravel()
             for value in columns.to_pylist()]
    if ascending:
        parts = [np.cumsum(part, dtype=kind) for part in parts]
    return np.concatenate(parts) if parts else np.empty(0, kind)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, where each is first, and the number among them of every key."""
    bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + bits > 63:
        return np.unique(keys, return_index=True, return_inverse=True)
    # Sorting keys together with their positions is much faster than sorting positions by key.
    keys = np.sort(keys << bits | np.arange(len(keys)))
    at, keys = keys & ((1 << bits) - 1), keys >> bits
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    number = np.empty(len(keys), np.int64)
    number[at] = np.cumsum(new) - 1
    return keys[new], at[new], number


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash; ascending hashes have ascending buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _short(hashes: np.ndarray, bits: int, buckets: int = 1) -> np.ndarray:
    """The first bits of hashes: those that tell their buckets, and ``bits`` more."""
    return hashes >> np.uint64(max(0, 64 - bits - (buckets - 1).bit_length()))


def _edges(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start, and the end."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))


def _table(schema: str, rows: list[tuple]):
    import pyarrow as pa

    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary(),
             "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(fields, columns)})


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents as numbers into a block's list of distinct words."""

    def number(batches: Iterator) -> Iterator:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        held: list[tuple] = []

        def flush() -> Iterator:
            nonlocal block, held
            words, where, count = np.unique(np.concatenate([part[2] for part in held]), return_inverse=True, return_counts=True)
            # Frequent words get small numbers, which take less room; END, the smallest hash, gets 0.
            rarity = -np.frexp(count)[1]
            rarity[0] = -99
            order = np.argsort(rarity, kind="stable")
            words, where = words[order], np.argsort(order)[where]
            lengths = np.concatenate([part[3] for part in held]).tolist()
            yield from _table(BLOCK_SCHEMA, [(block, [x for part in held for x in part[0]], [x for part in held for x in part[1]],
                                              lengths, _packed(where.astype("<u4")), _packed(words, ascending=True))]).to_batches()
            block, held = block + 1, []

        for batch in batches:
            if len(batch):
                held.append((batch.column(0).to_pylist(), batch.column(1).to_pylist(), *_tokens(batch.column(2))))
            if sum(len(part[2]) for part in held) >= BLOCK_TOKENS:
                yield from flush()
        if held:
            yield from flush()

    return staged(docs.mapInArrow(number, BLOCK_SCHEMA))


def _tokens(column) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an END after each text, and tokens per text."""
    data, at = laid_out(column)
    starts, ends = word_spans(data)
    words = np.maximum(span_hashes(data, starts, ends, fold_case=True), np.uint64(1))
    bounds = np.searchsorted(starts, at)
    return np.insert(words, bounds[1:], END), np.diff(bounds) + 1


class Block:
    """The texts of one block as numbers into ``words``."""

    def __init__(self, table):
        row = {name: table[name][0] for name in table.column_names}
        self.id, self.doc_id, self.held_out = row["block"].as_py(), row["doc_id"].values, row["held_out"].values
        self.lengths = row["n_tokens"].values.to_numpy()
        self.words = _unpacked(table["words"], np.uint64, ascending=True)
        self.tokens = _unpacked(table["tokens"], "<u4").astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.training = np.repeat(~self.held_out.to_numpy(zero_copy_only=False), self.lengths)

    def before(self, values: np.ndarray, at_start: int = 0) -> np.ndarray:
        """The value of the token before each token; before a text stands END, which is word 0."""
        shifted = np.concatenate(([at_start], values[:-1]))
        shifted[self.starts] = at_start
        return shifted

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of a token and the one before it, as in ``_distinct``."""
        return _distinct(self.before(self.tokens) * len(self.words) + self.tokens)

    def names(self, pairs: np.ndarray) -> np.ndarray:
        """A hash of each pair."""
        words = mix(self.words + np.uint64(1))
        return mix(words[pairs // len(words)] * np.uint64(3) + words[pairs % len(words)])

    def pair_requests(self, buckets: int) -> list[tuple]:
        """Rows of PAIR_SCHEMA."""
        names = np.sort(self.names(self.pairs[0]))
        bucket, short = _bucket(names, buckets), _short(names, PAIR_BITS, buckets)
        edges = _edges(bucket)
        return [(int(bucket[a]), self.id, _packed(short[a:b], ascending=True)) for a, b in zip(edges, edges[1:])]

    def again(self, answers) -> np.ndarray:
        """Whether each distinct pair may occur more than once in all texts."""
        pairs, _, of_token = self.pairs
        found = np.empty(len(pairs), bool)
        found[np.argsort(self.names(pairs), kind="stable")] = _unpacked(answers["own"], np.bool_)
        return found | (np.bincount(of_token) > 1)


class Seats:
    """The distinct (context, word) pairs of a block, and how they are spread over buckets.

    ``counts`` has how often each word of the block occurs in all training
    texts, ``again`` whether each pair may occur more than once in all texts.
    """

    def __init__(self, block: Block, depth: int, buckets: int, counts: np.ndarray | None = None, again: np.ndarray | None = None):
        words = len(block.words)
        if depth == 0:      # one restaurant, split over all buckets
            self.of_token, self.word, self.first = block.tokens, np.arange(words), None
            self.context, names, parts = np.zeros(words, np.int64), np.zeros(1, np.uint64), np.array([buckets])
            shared, once = np.ones(1, bool), np.zeros(words, bool)
            self.alone = np.zeros(words, np.int64)
        else:
            pairs, self.first, self.of_token = block.pairs
            self.context, self.word, once = pairs // words, pairs % words, ~again
            names, most, shared = mix(block.words + np.uint64(1)), counts, np.ones(words, bool)
            if depth == 2:
                contexts, shared = np.append(pairs, 0), np.append(again, True)      # the last one stands before a text
                names, most = block.names(contexts), np.minimum(counts[contexts // words], counts[contexts % words])
                ending = self.of_token
                keys, self.first, self.of_token = _distinct(block.before(ending, len(pairs)) * words + block.tokens)
                self.context, self.word = keys // words, keys % words
                once = ~(shared[self.context] & again[ending[self.first]])
            parts = 1 + (most // BLOCK_TOKENS).astype(np.int64)
            self.alone = (once & block.training[self.first]).astype(np.int64)
        self.parts, self.dishes = parts, mix(block.words)
        # Restaurants that only this block has customers for aren't sent.
        here = shared[self.context]
        self.own = np.bincount(self.context[~here], self.alone[~here], len(names))
        sent = np.flatnonzero(here)
        part = self.dishes[self.word[sent]] % parts[self.context[sent]].astype(np.uint64)
        # Every part of a split context is asked for its totals, whether or not the block has words there.
        split = np.flatnonzero((parts > 1) & shared) if depth else np.empty(0, np.int64)
        asked = np.repeat(split, parts[split])
        nth = np.arange(len(asked)) - np.repeat(np.cumsum(parts[split]) - parts[split], parts[split])
        owner = np.concatenate((self.context[sent], asked))
        place = mix(names[owner] + np.concatenate((part, nth.astype(np.uint64))) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(place, kind="stable")
        runs = _edges(place[order])[:-1]
        place, self.owner = place[order[runs]], owner[order[runs]]
        self.place, self.bucket = _short(place, PLACE_BITS, buckets), _bucket(place, buckets)
        in_full = np.concatenate((~once[sent], np.zeros(len(asked), bool)))[order]
        self.sizes = np.add.reduceat(in_full.astype(np.int64), runs)
        self.guests = np.add.reduceat(np.concatenate((self.alone[sent], np.zeros(len(asked), np.int64)))[order], runs)
        self.sent = sent[order[in_full]]

    def requests(self, block: int, n: np.ndarray, chance: np.ndarray) -> list[tuple]:
        """Rows of REQUEST_SCHEMA for seats with ``n`` customers; ``chance`` is that of each word of the block."""
        n, word = n[self.sent].astype("<u8"), self.word[self.sent]
        steps = np.clip(np.round(-4 * np.log2(chance[word] * self.parts[self.context[self.sent]])), 0, 255).astype(np.uint8)
        dishes = _short(self.dishes[word], DISH_BITS)
        sizes, guests, ends = self.sizes.astype("<u4"), self.guests.astype("<u4"), np.concatenate(([0], np.cumsum(self.sizes)))
        edges = _edges(self.bucket)
        return [(int(self.bucket[i]), block, _packed(self.place[i:j], ascending=True), _packed(sizes[i:j]), _packed(guests[i:j]),
                 *(_packed(values[ends[i]:ends[j]]) for values in (dishes, n, steps))) for i, j in zip(edges, edges[1:])]

    def seated(self, answers) -> tuple[np.ndarray, np.ndarray]:
        """Customers and tables of each seat."""
        found = _unpacked(answers["own"], SEATED)
        customers, tables = self.alone.copy(), self.alone.astype(float)
        customers[self.sent], tables[self.sent] = found["customers"], found["tables"] / DRAWS
        return customers, tables

    def sent_up(self, answers) -> np.ndarray:
        """Tables of each seat that this block sends to the parent."""
        tables = self.alone.copy()
        tables[self.sent] = _unpacked(answers["tables"], "<u4")
        return tables

    def totals(self, answers) -> tuple[np.ndarray, np.ndarray]:
        """Customers and tables of each context."""
        found = _unpacked(answers["totals"], SEATED)
        customers, tables = (np.bincount(self.owner, found[name], len(self.own)) for name in SEATED.names)
        return self.own + customers, self.own + tables / DRAWS


def log_stirling(most: int, discount: float) -> np.ndarray:
    """log S(n, t): the ways to seat n customers at t tables, by discount."""
    table = np.full((most + 1, most + 1), -np.inf)
    table[0, 0] = 0.0
    for n in range(1, most + 1):
        t = np.arange(1, n + 1)
        with np.errstate(divide="ignore"):
            table[n, 1:n + 1] = np.logaddexp(table[n - 1, t - 1], np.log(np.maximum(n - 1 - discount * t, 0)) + table[n - 1, t])
    return table


def draw_tables(n: np.ndarray, mass: np.ndarray, stirling: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by ``n`` customers of one dish, where a new table has weight ``mass``."""
    tables = np.minimum(n, 1).astype(np.int64)
    for count in np.unique(n[(n > 1) & (n <= EXACT_COUNT)]):
        rows = np.flatnonzero(n == count)
        weights = stirling[count, 1:count + 1] + np.log(mass[rows])[:, None] * np.arange(1, count + 1)
        weights = np.cumsum(np.exp(weights - weights.max(1, keepdims=True)), axis=1)
        tables[rows] = 1 + (weights < (rng.random(len(rows)) * weights[:, -1])[:, None]).sum(1)
    many = np.flatnonzero(n > EXACT_COUNT)
    seated, goal = np.ones(len(many)), n[many].astype(float)
    while (seated < goal).any():
        group = np.minimum(np.maximum(1, np.floor(seated / 16)), goal - seated)
        chance = mass[many] / (mass[many] + seated - DISCOUNT * tables[many])
        tables[many] += rng.binomial(group.astype(np.int64), np.clip(chance, 0, 1))
        seated += group
    return tables


def _seated(requests: DataFrame, depth: int, sweeps: bool = True) -> DataFrame:
    """Answers to ``requests``: per seat its customers and tables, and the tables it sends to the parent.

    Of the blocks that ask for a seat, the first with customers there gets the
    tables. Without ``sweeps`` every seat with customers has one table.
    """
    stirling = log_stirling(EXACT_COUNT, DISCOUNT)

    def seat(table):
        table = table.sort_by("block")
        names, sizes = _unpacked(table["places"], np.uint64, ascending=True), _unpacked(table["sizes"], "<u4")
        run_names, run_of = np.unique(names, return_inverse=True)
        guests = _unpacked(table["alone"], "<u4").astype(np.int64)
        alone = np.bincount(run_of, guests, len(run_names))
        dishes, n = _unpacked(table["words"], np.uint64), _unpacked(table["n"], "<u8").astype(np.int64)
        keys = mix(np.repeat(names, sizes) + mix(dishes) * np.uint64(5))
        _, first, seats = np.unique(keys, return_index=True, return_inverse=True)
        place = np.repeat(run_of, sizes)[first]
        chance = 2.0 ** (_unpacked(table["chance"], np.uint8)[first] / -4.0)
        customers = np.bincount(seats, n, len(first)).astype(np.int64)
        tables = np.minimum(customers, 1)
        drawn = DRAWS * tables
        if sweeps:
            rng = np.random.default_rng(table["bucket"][0].as_py())
            drawn = np.zeros(len(first), np.int64)
            for i in range(SETTLING_SWEEPS + DRAWS):
                taken = (alone + np.bincount(place, tables, len(run_names)))[place]
                tables = draw_tables(customers, (STRENGTH + DISCOUNT * taken) * chance, stirling, rng)
                drawn += tables * (i >= SETTLING_SWEEPS)
        with_customers = np.flatnonzero(n)
        _, at = np.unique(seats[with_customers], return_index=True)
        takes = with_customers[at]
        sent, averaged = np.zeros(len(n), "<u4"), np.zeros(len(n))
        sent[takes], averaged[takes] = tables[seats[takes]], drawn[seats[takes]] / DRAWS
        totals, own = np.empty(len(run_names), SEATED), np.empty(len(first), SEATED)
        own["customers"], own["tables"] = customers, drawn
        totals["customers"] = alone + np.bincount(place, customers, len(run_names))
        totals["tables"] = DRAWS * alone + np.bincount(place, drawn, len(run_names))
        totals, own = totals[run_of], own[seats]
        rows, a, i = [], 0, 0
        for block, bucket, run in zip(table["block"].to_pylist(), table["bucket"].to_pylist(), table["sizes"]):
            asked = _unpacked(_column(run), "<u4")
            b, j = a + int(asked.sum()), i + len(asked)
            rows.append((depth, block, bucket, _packed(own[a:b]), _packed(sent[a:b]), _packed(totals[i:j]),
                         int(n[a:b].sum() + guests[i:j].sum()), float(averaged[a:b].sum() + guests[i:j].sum())))
            a, i = b, j
        return _table(ANSWER_SCHEMA, rows)

    return staged(requests.groupBy("bucket").applyInArrow(seat, ANSWER_SCHEMA))


def _met_again(blocks: DataFrame, buckets: int) -> DataFrame:
    """Per block and bucket, whether each pair's short hash is there more than once; at depth -2."""

    def send(batches: Iterator) -> Iterator:
        for block in _each_block(batches):
            yield from _table(PAIR_SCHEMA, block.pair_requests(buckets)).to_batches()

    def compare(table):
        parts = [_unpacked(_column(value), np.uint64, ascending=True) for value in table["pairs"]]
        _, number, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        found = np.split((count > 1)[number], np.cumsum([len(part) for part in parts])[:-1])
        return _table(ANSWER_SCHEMA, [(-2, block, bucket, _packed(own), None, None, None, None) for block, bucket, own
                                      in zip(table["block"].to_pylist(), table["bucket"].to_pylist(), found)])

    return staged(blocks.mapInArrow(send, PAIR_SCHEMA).groupBy("bucket").applyInArrow(compare, ANSWER_SCHEMA))


def _each_block(batches: Iterator) -> Iterator[Block]:
    import pyarrow as pa

    for batch in batches:
        for i in range(len(batch)):
            yield Block(pa.Table.from_batches([batch.slice(i, 1)]))


def _column(value):
    import pyarrow as pa

    return pa.array([value.as_py()], pa.binary())


def _sums(answers: DataFrame) -> tuple[int, float]:
    """Customers and tables of all restaurants of a depth together."""
    row = answers.agg(F.sum("customers").alias("customers"), F.sum("seated").alias("tables")).first()
    return row["customers"] or 0, row["tables"] or 0.0


def score_documents(docs: DataFrame, folds: int = FOLDS) -> DataFrame:
    """One row per row of ``docs``: SCORE_SCHEMA.

    Scores are log10 probabilities of the whole text, its end counted as a
    token; ``base_score`` is that of smoothed word counts. Documents whose id
    is held out are scored but not learned from. Null texts are empty texts;
    repeated rows count as often as they occur; other columns are ignored. An
    empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    blocks = _blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                 F.coalesce(held_out("doc_id", folds), F.lit(False)).alias("held_out"), "text"))
    total = blocks.select(F.explode("n_tokens").alias("n")).agg(F.sum("n")).first()[0] or 0
    buckets = 1 + total // BLOCK_TOKENS

    def of_depth(answers, depth: int):
        import pyarrow.compute as pc

        return answers.filter(pc.equal(answers["depth"], depth)).sort_by("bucket")

    def count(batches: Iterator) -> Iterator:
        for block in _each_block(batches):
            words = len(block.words)
            n = np.bincount(block.tokens[block.training], minlength=words)
            yield from _table(REQUEST_SCHEMA, Seats(block, 0, buckets).requests(block.id, n, np.ones(words))).to_batches()

    # Depth -1 holds the plain counts of words.
    counted = _seated(blocks.mapInArrow(count, REQUEST_SCHEMA), -1, sweeps=False)
    train_tokens, vocabulary = _sums(counted)
    again = _met_again(blocks, buckets)

    def frequency(counts: np.ndarray) -> np.ndarray:
        return (counts + BASE_WEIGHT) / (train_tokens + BASE_WEIGHT * (vocabulary + 1))

    def ask(depth: int):
        """Sends a depth's customers: the training tokens, or the tables of the next longer contexts."""
        def requests(block, answers):
            block = Block(block)
            counts, _ = Seats(block, 0, buckets).seated(of_depth(answers, -1))
            known = counts, block.again(of_depth(answers, -2))
            seats = Seats(block, depth, buckets, *known)
            if depth == DEPTH:
                n = np.bincount(seats.of_token[block.training], minlength=len(seats.word))
            else:
                longer = Seats(block, depth + 1, buckets, *known)
                tables = longer.sent_up(of_depth(answers, depth + 1))
                n = np.bincount(seats.of_token[longer.first], tables, len(seats.word)).astype(np.int64)
            chance = frequency(counts) if depth else np.full(len(counts), 1 / (vocabulary + 1))
            return _table(REQUEST_SCHEMA, seats.requests(block.id, n, chance))

        return requests

    def with_answers(answers: DataFrame, function, schema: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(function, schema)

    needed = ["depth", "block", "bucket", "own", "tables"]
    counts = counted.unionByName(again).withColumn("tables", F.lit(None).cast("binary")).select(needed)
    levels = [counted]
    for depth in range(DEPTH, -1, -1):
        tables = levels[-1].withColumn("own", F.lit(None).cast("binary")).select(needed)
        known = counts if depth == DEPTH else counts.unionByName(tables)
        levels.append(_seated(with_answers(known, ask(depth), REQUEST_SCHEMA), depth))
    customers, seated = _sums(levels[-1])

    def discounted(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        return (customers - DISCOUNT * tables).astype(np.float32)

    def score(block, answers):
        import pyarrow as pa

        block = Block(block)
        words = Seats(block, 0, buckets)
        counts, _ = words.seated(of_depth(answers, -1))
        chance = discounted(*words.seated(of_depth(answers, 0))) + (STRENGTH + DISCOUNT * seated) / (vocabulary + 1)
        chance, shorter = chance / (STRENGTH + customers), words
        known = counts, block.again(of_depth(answers, -2))
        for depth in range(1, DEPTH + 1):
            found, seats = of_depth(answers, depth), Seats(block, depth, buckets, *known)
            guests, tables = (total[seats.context] for total in seats.totals(found))
            above = chance[shorter.of_token[seats.first]]
            chance = (discounted(*seats.seated(found)) + (STRENGTH + DISCOUNT * tables) * above) / (STRENGTH + guests)
            shorter = seats

        def per_text(values: np.ndarray):
            return pa.array(np.add.reduceat(values, block.starts))

        return pa.Table.from_arrays(
            [block.doc_id, block.held_out, pa.array(block.lengths), per_text((counts > 0).astype(np.int64)[block.tokens]),
             pa.array(np.full(len(block.lengths), train_tokens)), per_text(np.log10(frequency(counts))[block.tokens]),
             per_text(np.log10(chance)[shorter.of_token])],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answers = again.select(*needed[:-1], "totals")
    for level in levels:
        answers = answers.unionByName(level.select(*needed[:-1], "totals"))
    return with_answers(answers, score, SCORE_SCHEMA)


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(read_table(spark, tables_dir, "documents"))
