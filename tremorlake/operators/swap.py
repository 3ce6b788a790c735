"""Replacing whole partition folders of a table so that every one is either the old or the new.

New rows are written beside the table first. Then the plan of the swap is published under
one name, ``_swaps/open``, which only one swap of a table can hold, and folders change
places: the old one moves aside, the new one in. Nothing is deleted, so a swap that was
stopped can be finished or undone, and so can the last finished one.

A stopped swap never shows: until a folder's new rows are in, readers take its old ones
from where they were moved to. The next writer finishes the swap before its own.

Folders that were replaced stay under ``_swaps/<id>/old``, which Spark's readers pass
over; whoever keeps the lake decides when they go. Renaming a folder must be atomic, as
on HDFS and local disks. A table has one writer at a time.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession


class Folders:
    """The file system that a path is on."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._jvm = spark._jvm
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def names(self, path: str) -> list[str]:
        """What a folder holds; nothing if there is none."""
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._path(path))) if self.exists(path) else []

    def move(self, source: str, target: str) -> None:
        """Rename to a name that is not taken."""
        to = self._path(target)
        self._fs.mkdirs(to.getParent())
        if self._fs.exists(to) or not self._fs.rename(self._path(source), to):
            raise FileExistsError(f"cannot move {source} to {target}")

    def write(self, path: str, text: str) -> None:
        out = self._fs.create(self._path(path), False)
        out.write(text.encode())
        out.close()

    def read(self, path: str) -> str:
        found = self._jvm.java.util.Scanner(self._fs.open(self._path(path)), "UTF-8")
        try:
            return found.useDelimiter("\\A").next()
        finally:
            found.close()


@dataclass(frozen=True)
class Swap:
    """A swap of some of a table's partition folders; ``filled`` tells which of them have new rows."""

    table: str
    id: str
    filled: dict[str, bool]

    @property
    def home(self) -> str:
        return f"{self.table}/_swaps/{self.id}"

    def new(self, folder: str = "") -> str:
        return f"{self.home}/new/{folder}".rstrip("/")

    def old(self, folder: str = "") -> str:
        return f"{self.home}/old/{folder}".rstrip("/")

    def current(self, folder: str) -> str:
        return f"{self.table}/{folder}"


def _open_name(table: str) -> str:
    return f"{table}/_swaps/open"


def open_swap(spark: SparkSession, table: str) -> Swap | None:
    """The table's swap that was begun and not finished, if any."""
    folders = Folders(spark, table)
    if not folders.exists(_open_name(table)):
        return None
    plan = json.loads(folders.read(_open_name(table)))
    return Swap(table, plan["id"], plan["filled"])


def staging(table: str) -> Swap:
    """A new swap, to whose ``new()`` folder the new partitions are to be written. Its id tells its time."""
    return Swap(table, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", {})


def swap_in(spark: SparkSession, staged: Swap, replaced: list[str]) -> None:
    """Let the staged partitions take the places of the folders ``replaced``; those without new rows end up empty."""
    finish_swap(spark, staged.table)
    folders = Folders(spark, staged.table)
    filled = dict.fromkeys(replaced, False) | {f: True for f in folders.names(staged.new()) if "=" in f}
    plan = f"{staged.home}/plan"
    folders.write(plan, json.dumps({"id": staged.id, "filled": filled}))
    folders.move(plan, _open_name(staged.table))
    finish_swap(spark, staged.table)


def finish_swap(spark: SparkSession, table: str) -> None:
    """Carry an open swap to its end, from whatever step it was stopped at."""
    swap = open_swap(spark, table)
    if swap is None:
        return
    folders = Folders(spark, table)
    for folder, filled in swap.filled.items():
        if filled and not folders.exists(swap.new(folder)):
            continue
        if folders.exists(swap.current(folder)):
            folders.move(swap.current(folder), swap.old(folder))
        if filled:
            folders.move(swap.new(folder), swap.current(folder))
    folders.move(_open_name(table), f"{swap.home}/done")


def undo_swap(spark: SparkSession, table: str) -> bool:
    """Take back the table's open swap or, if none is open, the last finished one. Tells whether there was any."""
    folders = Folders(spark, table)
    swap = open_swap(spark, table)
    if swap is None:
        done = [s for s in folders.names(f"{table}/_swaps") if folders.exists(f"{table}/_swaps/{s}/done")]
        if not done:
            return False
        folders.move(f"{table}/_swaps/{done[-1]}/done", _open_name(table))
        swap = open_swap(spark, table)
    for folder, filled in swap.filled.items():
        if filled and not folders.exists(swap.new(folder)):
            folders.move(swap.current(folder), swap.new(folder))
        if folders.exists(swap.old(folder)):
            folders.move(swap.old(folder), swap.current(folder))
    folders.move(_open_name(table), f"{swap.home}/undone")
    return True


def moved_aside(spark: SparkSession, table: str) -> Iterator[str]:
    """Folders of old rows that an open swap has moved aside and not yet replaced."""
    swap = open_swap(spark, table)
    folders = Folders(spark, table)
    for folder, filled in (swap.filled if swap else {}).items():
        if filled and folders.exists(swap.new(folder)) and folders.exists(swap.old(folder)):
            yield swap.old(folder)
