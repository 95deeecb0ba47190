-- uses: assignments
SELECT row_id, outcome, period_row_id, treatment, diet_code FROM assignments
