"""The academic-records loads (hierarchy stage, enrolment stage, full load) and the
reports, audits and analyses built on their results."""
