-- uses: merged_bars
SELECT * EXCLUDE (precedence) FROM merged_bars
