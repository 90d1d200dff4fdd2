"""Find benchmark items in documents, also where their numbers, units or names were changed.

Texts are canonicalised first: numbers, units after numbers, and capitalised names inside a sentence
become typed placeholders. Windows of five canonical words are then hash-joined with those of the
benchmark. A window that is the same word for word always counts. Where values behind its placeholders were
changed, they must fit: within one alignment of item and document, equal values in the item stand for
equal values in the document. A copy passes, and so does a question asked again with other numbers; a
chance match of placeholders doesn't. A window of nothing but placeholders only matches the same values, or any five numbers in a
row would do. An item of fewer than five words is one window, and only its own words match:
with other values it would be found by chance.

Scripts that put no spaces between words are cut into characters.

Everything runs as DataFrame functions; no text leaves its task.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.words import computed, if_small, runs
from statloom.session import ensure_checkpoint_dir

WINDOW = 5
SLOT = "\u0001"
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l litre "
         "litres liter liters second seconds minute minutes hour hours day days week weeks month months year years "
         "percent degree degrees dollar dollars euro euros cent cents").split()
#: A character, with its marks, of a script without spaces between words. All are past U+0E00; asking that first is fast.
UNSPACED = r"(?=[\x{0E00}-\x{3FFFF}])([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*)"
#: Benchmark windows up to this number (16 bytes each and their slots) are sent to every executor.
BROADCAST_WINDOWS = 500_000


def canonical_windows(df: DataFrame, text: str, keep: list[str], short: Iterable[int] = (), whole: bool = False) -> DataFrame:
    """(``keep``, at, length, window, slots): a hash for every run of five canonical words, and the hashes of
    the values behind its placeholders (0 for plain words).

    Runs of the ``short`` lengths are added as they are written, without placeholders; with ``whole``, only
    those that are a whole text.
    """
    value = F.regexp_replace(F.col(text), UNSPACED, " $1 ")
    value = F.regexp_replace(value, r"(?<=[\p{Ll}\p{Nd},;] )(?=\p{Lu}\p{Ll})", f"{SLOT}p")
    value = F.regexp_replace(value, rf"(?<![\p{{L}}\p{{N}}{SLOT}.,])(?=\p{{Nd}})", f"{SLOT}n")
    value = F.regexp_replace(value, rf"({SLOT}n\S+ )(?=(?:{'|'.join(UNITS)})\b)", f"$1{SLOT}u")
    value = F.trim(F.regexp_replace(F.lower(value), rf"[^\p{{L}}\p{{M}}\p{{N}}{SLOT}]+", " "))
    df = computed(df.select(*keep, text), "_words", F.split(value, " ")).drop(text)
    slot = lambda w: F.startswith(w, F.lit(SLOT))
    df = computed(df, "_plain", F.transform("_words", lambda w: F.xxhash64(F.when(slot(w), F.substring(w, 1, 2)).otherwise(w))))
    df = computed(df, "_behind", F.when(F.exists("_words", slot), F.transform("_words", lambda w: F.when(slot(w), F.xxhash64(w)).otherwise(F.lit(0).cast("bigint")))))

    def window(i):
        behind = [F.get("_behind", i + k) for k in range(WINDOW)]
        no_word = reduce(lambda a, b: a & b, [F.coalesce(b, F.lit(0)) != 0 for b in behind])
        return F.when(no_word, F.xxhash64(*behind)).otherwise(F.xxhash64(*(F.get("_plain", i + k) for k in range(WINDOW))))

    made = [runs("_plain", WINDOW, lambda i: F.struct(
        i.alias("at"), F.lit(WINDOW).alias("length"), window(i).alias("window"),
        F.when(F.col("_behind").isNotNull(), F.slice("_behind", i + 1, WINDOW)).alias("slots")))]
    if short:
        df = computed(df, "_written", F.filter(F.transform("_words", lambda w: F.when(slot(w), F.substring(w, 3, 1 << 30)).otherwise(w)), lambda w: w != ""))
    for n in short:
        part = runs("_written", n, lambda i: F.struct(
            i.alias("at"), F.lit(n).alias("length"), F.xxhash64(F.lit(n), *(F.get("_written", i + k) for k in range(n))).alias("window"),
            F.lit(None).cast("array<bigint>").alias("slots")))
        made.append(F.when(F.size("_written") == n, part).otherwise(F.array()) if whole else part)
    return df.select(*keep, F.explode(F.concat(*made) if short else made[0]).alias("_w")).select(*keep, "_w.*")


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(``key``, text_key, ``item``, matched, share) for every document that holds an item.

    ``share`` is the part of the item's windows found in the document, at least ``least``; ``text_key``
    is the hash of the document's text, for keys that repeat. Null and empty texts hold nothing. Repeated documents are reported once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bench = canonical_windows(benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("_text")).distinct(), "_text", ["item"], range(1, WINDOW), whole=True)
    bench = bench.select("item", F.col("at").alias("item_at"), "length", "window", F.col("slots").alias("item_slots")).checkpoint()
    lengths = {r.length: r["count"] for r in bench.groupBy("length").count().collect()}
    n_windows, bench = sum(lengths.values()), bench.drop("length")
    sizes = bench.groupBy("item").agg(F.countDistinct("window").alias("windows"))
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("_text"))
    windows = canonical_windows(rows, "_text", ["id", "text_key"], sorted(lengths.keys() - {WINDOW})).drop("length")
    hits = windows.join(F.broadcast(bench) if n_windows <= BROADCAST_WINDOWS else bench, "window")
    none = F.array_repeat(F.lit(0).cast("bigint"), WINDOW)
    literal = F.coalesce("slots", none) == F.coalesce("item_slots", none)
    # An alignment is torn when one value of the item stands for several of the document. Its changed windows don't count.
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    hits = hits.groupBy("id", "text_key", "item", shift, "window").agg(F.first("slots").alias("slots"), F.first("item_slots").alias("item_slots"), F.max(literal).alias("literal")).checkpoint()
    where = ["id", "text_key", "item", "shift"]
    torn = (hits.where("slots is not null and item_slots is not null")
            .select(*where, F.explode(F.arrays_zip("slots", "item_slots")).alias("s")).where("s.item_slots != 0")
            .groupBy(*where, "s.item_slots").agg(F.min("s.slots").alias("low"), F.max("s.slots").alias("high")).where("low != high")
            .select(*(F.col(c).alias(f"_{c}") for c in where)).distinct())
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in where]
    fits = hits.where("literal").select("id", "text_key", "item", "window").union(
        hits.where("not literal").join(torn, same, "left_anti").select("id", "text_key", "item", "window"))
    found = fits.groupBy("id", "text_key", "item").agg(F.countDistinct("window").alias("matched"))
    out = found.alias("f").join(F.broadcast(sizes) if n_windows <= BROADCAST_WINDOWS else sizes, found.item.eqNullSafe(sizes.item)).select(
        F.col("id").alias(key), "text_key", F.col("f.item").alias(item), "matched", (F.col("matched") / F.col("windows")).alias("share"))
    return out.where(F.col("share") >= least)


def without_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = find_items(docs, benchmark, least).select(F.col("doc_id").alias("_leak_id"), F.col("text_key").alias("_leak_text")).distinct().checkpoint()
    return docs.join(if_small(leaks), docs.doc_id.eqNullSafe(F.col("_leak_id")) & (F.xxhash64(docs.text) == F.col("_leak_text")), "left_anti")
