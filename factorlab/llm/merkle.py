"""Document fingerprints as Merkle trees over sections, paragraphs and phrases.

Each node's hash covers all text below it. Equal roots mean equal texts; where two trees differ,
only branches with different hashes need a look, and those lead to the edited paragraphs. Spark's
own functions build and compare the trees, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sections are parted by blank lines, paragraphs by line ends.
SECTION_END = r"(?<=\n[ \t]{0,9}\n)(?=[^\n])"
PARAGRAPH_END = r"(?<=\n)"
# A leaf is a phrase. It ends with its line, or after a word that ends in a common letter, a mark or
# a character beyond ASCII: every second to fourth word. As the words alone decide, one that is added or
# lost changes the leaf around it and no other.
LEAF_END = r"\n|(?<=[en.,!?;:]|[^ -~])\s+"
ROOT = 32
MAX_INT = 2**31 - 1


def merkle_tree(text: Column) -> Column:
    """The tree of a text: ``sections``, each with its ``hash`` and ``paragraphs``; those with theirs.

    A null text has the tree of an empty one. Hashes are 128 bits in hex: of the text itself for a
    paragraph, of the joined hashes below for a section.
    """
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), SECTION_END),
        lambda section: F.transform(F.split(section, PARAGRAPH_END), F.md5),
    )
    return F.transform(paragraphs, lambda p: F.struct(F.md5(F.array_join(p, "")).alias("hash"), p.alias("paragraphs")))


def merkle_root(tree: Column) -> Column:
    """The hash of a whole tree: equal exactly if the texts are (short of a collision in 128 bits)."""
    return F.md5(F.array_join(F.transform(tree, lambda s: s["hash"]), ""))


def leaves(text: Column) -> Column:
    """Short hashes of the distinct phrases of a text, in order of appearance and parted by dots."""
    return F.array_join(F.array_distinct(F.transform(F.split(text, LEAF_END), lambda p: F.substring(F.hex(F.xxhash64(F.trim(p))), -7, 7))), ".")


def fingerprint(text: Column) -> Column:
    """A text's root hash followed by the leaves of its phrases, all in hex and parted by dots."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(merkle_root(merkle_tree(text)), F.lit("."), leaves(text))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are: 1 for equal roots, else the shared part of the larger's leaves."""
    first, second = (F.split(F.substring(x, ROOT + 2, MAX_INT), r"\.") for x in (a, b))
    shared = F.size(F.array_intersect(first, second))
    return F.when(F.substring(a, 1, ROOT) == F.substring(b, 1, ROOT), 1.0).otherwise(shared / F.greatest(F.size(first), F.size(second)))


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Where two trees differ: ``section`` and ``paragraph``, from 0, of each new or changed paragraph.

    Sections whose hash occurs in the earlier tree are skipped as a whole, so moved ones do not count.
    """
    known = F.transform(before, lambda s: s["hash"])
    old = F.flatten(F.transform(before, lambda s: s["paragraphs"]))

    def changed(earlier: Column, section: Column, i: Column) -> Column:
        marked = F.transform(section["paragraphs"], lambda p, j: F.struct(i.alias("section"), j.alias("paragraph"), p.alias("hash")))
        new = F.filter(marked, lambda p: ~F.array_contains(earlier["old"], p["hash"]))
        return F.when(F.array_contains(earlier["known"], section["hash"]), F.slice(new, 1, 0)).otherwise(new)

    # As the only element of an array, the earlier hashes are listed once and not for every paragraph.
    earlier = F.array(F.struct(known.alias("known"), old.alias("old")))
    found = F.transform(earlier, lambda e: F.flatten(F.transform(after, lambda s, i: changed(e, s, i))))[0]
    return F.transform(found, lambda p: F.struct(p["section"], p["paragraph"]))


def fingerprint_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``fingerprint`` of each whole text, in place of any column of that name.

    Null and empty texts share one fingerprint. Repeated rows each get the same one; all other
    columns stay as they are.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col(text_col)))
