"""Incremental and streaming maintenance of the page-view tables."""
