"""Command-line interface: ``python -m clickodds JOB ...``."""

import argparse
import logging
from collections.abc import Sequence

from clickodds.cli import clicks, scores, streams
from clickodds.session import build_session
