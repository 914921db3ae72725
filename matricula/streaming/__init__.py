"""Continuous and resumable enrolment loads.

``state`` holds the incremental form of the enrolment stage; ``enrolment_stream`` runs
it under Structured Streaming, ``resume`` runs it workbook by workbook with a manifest.
"""
