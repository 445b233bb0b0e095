"""Transform the output of epidemic-trend model runs into tables for review and release.

The packages are layered in this order:

* ``functions``: column expressions;
* ``operators``: DataFrame transformations;
* ``sources``: readers and writers;
* ``jobs`` and ``streaming``: restartable batch and streaming jobs that publish tables;
* ``plans``: ready-to-run queries over a directory of input tables.
"""

__version__ = "0.1.0"
