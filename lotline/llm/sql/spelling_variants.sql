-- The words of at least 7 code points that occur twice in `occurrences`, with their forms and roots.
-- Near words are found by blanking one place, where a word has either a letter or none.
WITH RECURSIVE vocabulary AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
),
places AS (SELECT *, unnest(range(length(word) + 1)) AS place FROM vocabulary),
blanked AS (
    SELECT word, n, left(word, place) AS head, substr(word, place + 2) AS tail FROM places WHERE place < length(word)
    UNION ALL
    SELECT word, n, left(word, place), substr(word, place + 1) FROM places
),
near AS (
    SELECT DISTINCT a.word, b.word AS other, b.n AS other_n
    FROM blanked AS a JOIN blanked AS b USING (head, tail)
    WHERE a.word <> b.word
),
forms AS (
    SELECT word, n, count(other) AS n_near,
        first(other ORDER BY other_n DESC, other) FILTER (other_n >= 10 * n) AS form,
        max(other_n) FILTER (other_n >= 10 * n) AS form_n
    FROM vocabulary LEFT JOIN near USING (word)
    GROUP BY word, n
),
chains AS (
    SELECT word, word AS root, form AS onward FROM forms
    UNION ALL
    SELECT chains.word, forms.word, forms.form FROM chains JOIN forms ON forms.word = chains.onward
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE onward IS NULL
