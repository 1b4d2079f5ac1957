"""Readers for the live logs, the timetable files and the reference files."""
