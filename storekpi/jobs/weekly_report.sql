WITH $weekly_scope
$weekly_lines
