"""Metrics, XML rendering and content ids for the four regulatory reports."""
