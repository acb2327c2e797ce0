"""Versions of a classifier, one of them in service.

A folder holds one classifier store per version and one empty file per
publication, whose name carries a running number and the version. Creating that
file is the only step that changes what is in service: before it, readers get the
old version, after it the new one, and a run that stops earlier changes nothing.
Versions and publications are never removed, so an older version can be published
again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ..session import file_system
