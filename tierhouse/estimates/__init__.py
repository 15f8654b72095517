"""Approximate reports that use fixed-size sketches to avoid large shuffles when exact results are not required."""
