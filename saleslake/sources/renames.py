"""A crash-safe, rename-based commit protocol for replacing files.

New files are written to a hidden staging directory along with a manifest of pending renames. Renaming that directory
is the commit point. The next reader or writer completes any remaining renames. Paths are never reused, so it is safe
to retry a rename or run it concurrently.
"""

import json

from saleslake.sources.locations import Draft, Location

_MANIFEST_FILE = "renames.json"


def commit_renames(
    staging_dir: Draft,
    folder: Location,
    commit_id: str,
    removals: dict[str, str],
    additions: dict[str, str],
) -> bool:
    """Move the old files in ``removals`` within ``folder``, then move in ``additions`` from ``staging_dir``.

    Both dictionaries map relative source paths to target paths in ``folder``.
    Returns False, and changes nothing, if another commit with the same ``commit_id`` is in progress.
    """
    commit_dir = f"_change-{commit_id}"
    renames = removals | {
        f"{commit_dir}/{source}": target for source, target in additions.items()
    }
    (staging_dir / _MANIFEST_FILE).write_text(json.dumps(renames))
    if not staging_dir.publish_as(folder / commit_dir):
        return False
    complete_pending_renames(folder)
    staging_dir.withdraw()
    return True


def complete_pending_renames(folder: Location) -> None:
    """Apply any renames in ``folder`` that are committed but still pending."""
    for manifest in folder.glob(f"_change-*/{_MANIFEST_FILE}"):
        for source, target in json.loads(
            (folder / manifest).read_text() or "{}"
        ).items():
            (folder / source).move_to(folder / target)
        (folder / manifest).move_to(folder / f"{manifest}.done")
