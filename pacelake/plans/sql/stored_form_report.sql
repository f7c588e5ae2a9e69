SELECT * FROM run_form_report
