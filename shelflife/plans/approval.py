"""Approval codes that tie a confirmed purge to a reviewed preview.

Row selection is deterministic for the same tables, policy, cutoffs and options. A hash of those
inputs therefore identifies the selected rows, and a preview does not need to persist anything.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict
from hashlib import sha256

from shelflife.policy import Policy
from shelflife.sources import files
from shelflife.sources.schemas import DECLARED_SCHEMAS
from shelflife.sources.warehouse import Warehouse


def compute_approval_code(
    warehouse: Warehouse,
    policy: Policy,
    job_config: Mapping[str, object],
    report_path: str | None = None,
) -> str:
    """Hash the inputs that determine which rows are deleted. ``job_config`` is the command and options.

    The code changes with any exported file or published version of a billing table, detected from
    file listings alone. It guards against mistakes and is neither a secret nor a signature.
    """
    spark, export = warehouse.spark, warehouse.export
    has_report = report_path is not None and files.exists(spark, report_path)
    version_paths = (
        path for name in DECLARED_SCHEMAS for path in warehouse.paths(name)
    )
    payload = {
        "job": job_config,
        "policy": asdict(policy),
        "report": files.read_text(spark, report_path) if has_report else None,
        "export": export.stamp(filter(export.has, DECLARED_SCHEMAS)),
        "tables": [path.removeprefix(warehouse.folder) for path in version_paths],
    }
    return sha256(
        json.dumps(payload, sort_keys=True, default=str).encode()
    ).hexdigest()[:12]
