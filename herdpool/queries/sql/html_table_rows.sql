SELECT row_id, '<tr>' || array_to_string([
  '<td>' || replace(replace(replace(coalesce(cell, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td>'
  FOR cell IN [
    row_id::TEXT, study_seq::TEXT, animal_id::TEXT, ear_tag, rfid, sex, breed, birth_date::TEXT, treatment_group,
      remarks
  ]
], '') || '</tr>' AS row_html
FROM animals
