SELECT line FROM incident_lines
