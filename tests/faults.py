"""Fault injection helpers that simulate a job's process being killed at a chosen commit."""

from dataclasses import dataclass, field

from tillwater.sources.store import Store


class Crash(RuntimeError):
    """A simulated crash injected by a test."""


@dataclass(frozen=True)
class FaultInjectingStore(Store):
    """A store that passes each commit on table ``target`` to the next handler in ``interruptions``, if any remain."""

    target: str = ""
    interruptions: list = field(default_factory=list)

    def table(self, name, *layout):
        table = super().table(name, *layout)
        original_claim = table.folder.claim

        def claim_with_faults(*args):
            if name == self.target and self.interruptions:
                return self.interruptions.pop(0)(lambda: original_claim(*args))
            return original_claim(*args)

        table.folder.claim = claim_with_faults
        return table


def inject_commit_faults(store, table_name, *interruptions):
    return FaultInjectingStore(
        store.spark, store.root, store.locations, table_name, list(interruptions)
    )


def die_before(commit):
    raise Crash("died with files written but not committed")


def die_after(commit):
    commit()
    raise Crash("died just after committing")
