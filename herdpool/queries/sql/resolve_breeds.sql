-- uses: animal_breeds
SELECT row_id, outcome, matched_on, breed_name, code3 FROM animal_breeds
