"""Inputs and stored tables: worksheet exports, plan uploads and the snapshot table store."""
