"""Readers for seller tables and uploaded report files."""
