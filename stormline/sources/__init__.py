"""Readers and writers: input tables, CSV exports, workbooks, requests, model bundles."""
