"""Column expressions: scalar functions and aggregate expressions."""

from panelwise.functions.scalar import *
from panelwise.functions.aggregates import *
