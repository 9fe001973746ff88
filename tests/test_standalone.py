"""The package stands alone: it imports in a process that sees only itself."""

from __future__ import annotations

import re
import subprocess
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]


def test_package_imports_without_anything_else_from_the_repository():
    with tempfile.TemporaryDirectory() as tmp:
        link = Path(tmp) / "skydesk"
        link.symlink_to(ROOT / "skydesk", target_is_directory=True)
        code = (
            "import importlib, pkgutil, skydesk\n"
            "for m in pkgutil.walk_packages(skydesk.__path__, 'skydesk.'):\n"
            "    importlib.import_module(m.name)\n"
            "import sys\n"
            "assert not any(n.startswith('_checks') or n == '__spark_entry__' for n in sys.modules)\n"
            "print('ok')\n"
        )
        out = subprocess.run(
            [sys.executable, "-c", code], cwd=tmp, capture_output=True, text=True, timeout=300
        )
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.strip().endswith("ok")


@pytest.mark.parametrize("path", sorted(p for p in (ROOT / "skydesk").rglob("*.py")))
def test_no_module_refers_to_the_checking_code(path):
    text = path.read_text()
    assert not re.search(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", text, re.MULTILINE)
